"""Finds secrets in texts, and credentials whose parts only mean something together.

Three kinds of span are reported wherever they occur:

* ``assign``: a value of at least 8 characters assigned to a password, secret, token or API key
* ``access``: an access key identifier, ``AKIA`` and at least 12 further capitals or digits
* ``hex``: at least 32 lower-case hexadecimal digits

Three weaker kinds would raise too many false alarms alone. They are reported only as parts of one
credential, that is, when a secret of any kind stands within reach of an identifier:

* ``account``: a user, login, account or client name that is assigned
* ``key``: a run of 20 to 100 letters, digits and ``+/_-`` with lower case, upper case and digits
* ``endpoint``: the scheme and host of a URL, or a host that is assigned

``access`` and ``account`` identify, ``assign``, ``hex`` and ``key`` are secrets, and an endpoint
belongs to every credential in reach. Weak spans that overlap one of the first three kinds add
nothing and are left out. The scope of an identifier reaches ``reach`` characters to both sides;
identifiers and parts meet by document and stretch of text, so that no join compares all spans of
a document. Texts themselves are not shuffled, only positions.

Spans are in code points, with exclusive end, and spans of one kind don't overlap. Defined results:
a null or empty text has no spans; a repeated row gives the same result again; null ids and rows
that share an id are told apart by their texts. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm.membership import same

VALUE = "[A-Za-z0-9+/_.=-]+"
GIVEN = r"""["']?\x20*[:=]\x20*["']?"""
ASSIGN = rf"(?i)(password|passwd|secret|token|api_?key){GIVEN}({VALUE})"
ACCESS = "AKIA[A-Z0-9]{12,}"
HEX = "[0-9a-f]{32,}"
ACCOUNT = rf"(?i)\b(?:user|username|login|account|client_?id|(?:access_?)?key_?id){GIVEN}[A-Za-z0-9+/_.=@-]{{3,}}"
KEY = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,100}(?![A-Za-z0-9+/_-])"
ENDPOINT = rf"(?i)\b(?:[a-z][a-z0-9+.-]{{1,20}}://|(?:host|hostname|server|endpoint){GIVEN})[a-z0-9-]+(?:\.[a-z0-9-]+)+(?::[0-9]+)?"

KINDS = ["assign", "access", "hex", "account", "key", "endpoint"]
BASE_KINDS = KINDS[:3]
IDENTIFIERS = ["access", "account"]
SECRETS = ["assign", "hex", "key"]
REACH = 300
CELL = 1000  # characters in one stretch of text
MATCHES = "array<struct<kind:string,gap:int,size:int,valid:boolean>>"


def _matches(text: Column, kind: str, pattern: str, is_valid: Callable[[Column], Column] = lambda hit: F.lit(True)) -> Column:
    """All matches of a pattern: the length of the text before each (from the last match on), its own length, and whether it counts."""
    pairs = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"), F.split(text, pattern, -1).alias("gap"))
    found = F.transform(
        F.filter(pairs, lambda p: p["hit"].isNotNull()),
        lambda p: F.struct(F.lit(kind).alias("kind"), F.length(p["gap"]).alias("gap"), F.length(p["hit"]).alias("size"), is_valid(p["hit"]).alias("valid")),
    )
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(MATCHES))


def _candidates(docs: DataFrame) -> DataFrame:
    """All spans of columns ``document`` and ``text``, weak ones only in texts with an identifier."""
    text, no_matches = F.col("text"), F.array().cast(MATCHES)
    mixed = lambda hit: hit.rlike("[a-z]") & hit.rlike("[A-Z]") & hit.rlike("[0-9]")
    weak = F.concat(_matches(text, "account", ACCOUNT), _matches(text, "key", KEY, mixed), _matches(text, "endpoint", ENDPOINT))
    base = [_matches(text, "assign", ASSIGN, lambda hit: F.length(F.regexp_extract(hit, ASSIGN, 2)) >= 8), _matches(text, "access", ACCESS), _matches(text, "hex", HEX)]
    spans = F.concat(*base, F.when(text.rlike(ACCESS) | text.rlike(ACCOUNT), weak).otherwise(no_matches))
    found = (
        docs.select("document", F.xxhash64("text").alias("version"), F.posexplode_outer(spans).alias("i", "span"))
        .filter("span IS NOT NULL")
        .select("document", "version", "i", "span.*")
        .dropDuplicates(["document", "version", "i"])
    )
    end = F.sum(F.col("gap") + F.col("size")).over(Window.partitionBy("document", "version", "kind").orderBy("i"))
    return found.withColumn("end", end).filter("valid").select("document", "version", "kind", (F.col("end") - F.col("size")).alias("start"), "end")


def _without_covered(spans: DataFrame) -> DataFrame:
    """Leaves out weak spans that overlap a span of the base kinds."""
    by_start = Window.partitionBy("document", "version").orderBy("start")
    base = F.col("kind").isin(BASE_KINDS)
    covered = (F.max(F.when(base, F.col("end"))).over(by_start) > F.col("start")) | (
        F.min(F.when(base, F.col("start"))).over(by_start.rangeBetween(Window.currentRow, Window.unboundedFollowing)) < F.col("end")
    )
    return spans.withColumn("covered", F.coalesce(covered, F.lit(False))).filter(base | ~F.col("covered")).drop("covered")


def _linked(spans: DataFrame, reach: int) -> DataFrame:
    """The weak spans among those that form a credential."""
    span = F.struct("kind", "start", "end")
    low, high = F.greatest(F.col("start") - reach, F.lit(0)), F.col("end") + reach
    scopes = spans.filter(F.col("kind").isin(IDENTIFIERS)).select(
        "document", "version", span.alias("identifier"), low.alias("low"), high.alias("high"), F.explode(F.sequence((low / CELL).cast("long"), (high / CELL).cast("long"))).alias("cell")
    )
    parts = spans.filter(~F.col("kind").isin(IDENTIFIERS)).select("document", "version", span.alias("part"), (F.col("start") / CELL).cast("long").alias("cell"))
    at = [same(scopes["document"], parts["document"]), scopes["version"] == parts["version"], scopes["cell"] == parts["cell"]]
    inside = (F.col("part.start") >= F.col("low")) & (F.col("part.end") <= F.col("high"))
    credential = Window.partitionBy(scopes["document"], scopes["version"], "identifier")
    return (
        scopes.join(parts, [*at, inside])
        .select(scopes["document"], scopes["version"], "identifier", "part", F.max(F.col("part.kind").isin(SECRETS)).over(credential).alias("complete"))
        .filter("complete")
        .select("document", "version", F.explode(F.array("identifier", "part")).alias("span"))
        .select("document", "version", "span.*")
        .filter(~F.col("kind").isin(BASE_KINDS))
        .distinct()
    )


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", reach: int = REACH) -> DataFrame:
    """Each row's id and ``spans``: the ``kind``, ``start`` and ``end`` of all secrets in its text, by start."""
    texts = docs.select(docs[id_col].alias("document"), docs[text_col].alias("text"))
    spans = _without_covered(_candidates(texts))
    found = spans.filter(F.col("kind").isin(BASE_KINDS)).unionByName(_linked(spans, reach))
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    per_text = found.groupBy("document", "version").agg(F.array_sort(F.collect_list(F.struct("start", rank.alias("rank"), "end", "kind"))).alias("spans"))
    rows = texts.select("document", F.xxhash64("text").alias("version"))
    spans = F.transform("spans", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return rows.join(per_text, [same(rows["document"], per_text["document"]), rows["version"] == per_text["version"]], "left").select(
        rows["document"].alias(id_col), F.coalesce(spans, F.array().cast("array<struct<kind:string,start:bigint,end:bigint>>")).alias("spans")
    )

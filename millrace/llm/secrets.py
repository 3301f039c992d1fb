"""Finding secrets in texts with a trigram index.

For each rule, the trigrams that every match must hold are derived from its
pattern as alternatives of sets. The index lists, for each such trigram, the
texts that hold it; a text that holds all trigrams of one alternative is a
candidate and is searched with the pattern. Rules without such trigrams search
every text.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from re import _parser as parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GAP = "\0"
MOST_ALTERNATIVES = 64


@dataclass(frozen=True)
class Rule:
    """A kind of secret. ``value`` (a group of ``pattern``) must have ``least`` characters; ``any_case``: of ASCII letters."""

    kind: str
    pattern: str
    value: int = 0
    least: int = 1
    any_case: bool = False

    @property
    def java(self) -> str:
        return f"(?i){self.pattern}" if self.any_case else self.pattern


# Between the lines of a key: white space, also escaped as in JSON, and the quotes and marks of code and comments.
BREAK = r"""(?:[\s"',+>#*]|\\[nrt"])"""
# The first line of a key, its headers and base64 lines, then the line that ends it. Without that one, a short last line
# counts if it is padded, ends the text, or is whole base64 on a line of its own.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
    rf"(?:{BREAK}++(?:Proc-Type|DEK-Info|Comment|Version):[^\r\n\\]*+)*+"
    rf"(?:{BREAK}*+[A-Za-z0-9+/]{{20,}}+={{0,2}}+)*+"
    rf"(?:{BREAK}*+[A-Za-z0-9+/]*+={{0,2}}+{BREAK}*+-----END [A-Z ]{{0,20}}PRIVATE KEY-----"
    rf"|(?<=[A-Za-z0-9+/]{{20}}){BREAK}++(?:[A-Za-z0-9+/]++(?:={{1,2}}|\Z)"
    r"|(?:[A-Za-z0-9+/]{4})++(?=[ \t]*+(?:[\r\n]|\\n|\Z))))?"
)
BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6, True),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
RULES = (
    *BASE_RULES,
    Rule("code_host", r"(ghp|gho|ghu|ghs|ghr)_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("cloud_key", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("private_key", PRIVATE_KEY),
)


def _literals(parsed) -> list[str]:
    """Alternatives of what a pattern matches, with ``GAP`` for any part that isn't fixed text."""
    found = [""]
    for kind, value in parsed:
        name = str(kind)
        if name == "LITERAL":
            part = [chr(value).lower()]
        elif name == "SUBPATTERN":
            part = _literals(value[3])
        elif name == "BRANCH":
            part = [x for branch in value[1] for x in _literals(branch)]
        elif name == "MAX_REPEAT" and value[0] == 0 and value[1] == 1 and GAP not in "".join(inner := _literals(value[2])):
            part = ["", *inner]
        elif name == "MAX_REPEAT" and value[0] > 0:
            part = [x + GAP for x in _literals(value[2])]
        else:
            part = [GAP]
        found = [a + b for a, b in product(found, part)]
        if len(found) > MOST_ALTERNATIVES:
            return [GAP]
    return found


def _trigrams(text: str) -> frozenset[str]:
    """The first, middle and last trigram of each fixed run of ``text``: enough to tell most texts apart."""
    runs = [run for run in text.split(GAP) if len(run) > 2]
    return frozenset(run[i:i + 3] for run in runs for i in (0, (len(run) - 3) // 2, len(run) - 3))


def trigram_query(rule: Rule) -> list[frozenset[str]]:
    """Sets of lower-case trigrams; each match holds all of one set. Empty: some match needs none."""
    sets = {_trigrams(text) for text in _literals(parser.parse(rule.pattern))}
    return [] if frozenset() in sets else sorted(sets, key=sorted)


def trigram_index(texts: DataFrame, trigrams: list[str]) -> DataFrame:
    """(trigram, key) for each of ``trigrams`` in each text of ``texts`` (key, text), in any case."""
    held = F.array_compact(F.array(*[F.when(F.contains("folded", F.lit(t)), F.lit(t)) for t in trigrams]))
    # explode_outer: for explode, Spark would add a filter that searches the text again
    return (texts.select("key", F.lower("text").alias("folded")).select("key", held.alias("held"))
            .select("key", F.explode_outer("held").alias("trigram")))


def candidates(index: DataFrame, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """(key, kinds): the kinds whose trigram query a text satisfies, from the postings of ``index``."""
    terms = [(kind, i, t, len(q)) for kind, sets in queries.items() for i, q in enumerate(sets) for t in sorted(q)]
    wanted = index.sparkSession.createDataFrame(terms, "kind string, alternative int, trigram string, needed int")
    # one row for each trigram of a rule: as small as the rules
    return (index.join(F.broadcast(wanted), "trigram")
            .groupBy("key", "kind", "alternative", "needed").agg(F.count("*").alias("held")).where("held >= needed")
            .groupBy("key").agg(F.collect_set("kind").alias("kinds")))


def spans(text: Column, rule: Rule) -> Column:
    """Leftmost non-overlapping matches as an array of (start, end) in code points."""
    pattern = F.lit(rule.java)
    between, found = F.split(text, rule.java, -1), F.regexp_extract_all(text, pattern, F.lit(0))
    value = (lambda m: F.regexp_extract(m, rule.java, rule.value)) if rule.value else (lambda m: m)
    parts = F.zip_with(F.slice(between, F.lit(1), F.size(found)), found, lambda gap, m: F.struct(
        F.char_length(gap).alias("gap"), F.char_length(m).alias("length"), (F.char_length(value(m)) >= rule.least).alias("kept")))
    state = "struct<at:int,found:array<struct<start:int,end:int>>>"

    def add(seen: Column, part: Column) -> Column:
        start = seen["at"] + part["gap"]
        end = start + part["length"]
        here = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(part["kept"], F.concat(seen["found"], here))
                        .otherwise(seen["found"]).alias("found")).cast(state)

    return F.aggregate(parts, F.struct(F.lit(0).alias("at"), F.array().alias("found")).cast(state), add, lambda s: s["found"])


def with_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with ``secrets``: an array of (start, rank, kind, end) by start, then rank of the rule.

    Whole texts are searched; a null text has no secrets. Rows may repeat, and
    ids are not used. Postings are counted per text before they are shuffled,
    so a trigram that most texts hold costs no task more than another.
    """
    queries = {r.kind: trigram_query(r) for r in rules}
    indexed = {kind: q for kind, q in queries.items() if q}
    keyed = docs.withColumn("_key", F.xxhash64(*[c for c in ("doc_id", "text") if c in docs.columns]))
    text = F.coalesce(F.col("text"), F.lit(""))
    if indexed:
        trigrams = sorted({t for sets in indexed.values() for q in sets for t in q})
        found = candidates(trigram_index(keyed.select(F.col("_key").alias("key"), "text"), trigrams), indexed)
        keyed = keyed.join(found.withColumnsRenamed({"key": "_found", "kinds": "_kinds"}), F.col("_key") == F.col("_found"), "left")
    none = F.array().cast("array<struct<start:int,end:int>>")
    ranked = []
    for rank, rule in enumerate(rules):
        likely = F.rlike(text, F.lit(rule.java))
        if rule.kind in indexed:
            likely = F.coalesce(F.array_contains("_kinds", rule.kind), F.lit(False)) & likely
        ranked.append(_named(F.when(likely, spans(text, rule)).otherwise(none), rank, rule.kind))
    return keyed.withColumn("secrets", F.array_sort(F.concat(*ranked))).select(*[c for c in docs.columns if c != "secrets"], "secrets")


def _named(found: Column, rank: int, kind: str) -> Column:
    return F.transform(found, lambda s: F.struct(
        s["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), s["end"].alias("end")))


def of_kind(secrets: Column, kind: str) -> Column:
    return F.filter(secrets, lambda s: s["kind"] == kind)


def span_list(secrets: Column) -> Column:
    """kind:start:end of each secret, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(docs: DataFrame, mark: str = "[secret]", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with every secret replaced by ``mark``; texts without secrets stay as they are.

    Overlapping secrets are replaced as one. ``n_chars``, if there, is set anew;
    other columns stay, one named ``secrets`` too.
    """
    own = {"secrets": "_own_secrets"} if "secrets" in docs.columns else {}
    found = with_secrets(docs.withColumnsRenamed(own), rules)
    state = "struct<at:int,text:string>"

    def cut(seen: Column, s: Column) -> Column:
        kept = F.substring(F.col("text"), seen["at"] + 1, s["start"] - seen["at"])
        new = F.struct(s["end"].alias("at"), F.concat(seen["text"], kept, F.lit(mark)).alias("text"))
        longer = F.struct(F.greatest(seen["at"], s["end"]).alias("at"), seen["text"].alias("text"))
        return F.when((s["start"] >= seen["at"]), new.cast(state)).otherwise(longer.cast(state))

    clean = F.aggregate("secrets", F.struct(F.lit(0).alias("at"), F.lit("").alias("text")).cast(state), cut,
                        lambda s: F.concat(s["text"], F.substring(F.col("text"), s["at"] + 1, F.char_length("text"))))
    found = found.withColumn("text", F.when(F.size("secrets") > 0, clean).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.when(F.size("secrets") > 0, F.char_length("text").cast(docs.schema["n_chars"].dataType))
                                 .otherwise(F.col("n_chars")))
    return found.drop("secrets").withColumnsRenamed({new: old for old, new in own.items()}).select(*docs.columns)

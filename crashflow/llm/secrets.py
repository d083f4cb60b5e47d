"""Secret scan through an inverted index of trigrams.

Each rule's pattern is turned into a Boolean query of the lower-case trigrams
that every match must hold. The index lists, for those trigrams, the documents
that contain them; intersecting the lists gives the candidates, and only they
are searched with the pattern itself. A rule without mandatory trigrams
searches every document, before the join with the candidates, to which only
texts that can match another rule are sent. All steps are DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_
from re import _constants as kind_of
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN = 256  # matches whose spans are listed together


@dataclass(frozen=True)
class Rule:
    """A kind of secret: a pattern whose ``group`` must be at least ``min_chars`` long."""
    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 0


# Assigned passwords and keys, access key ids, long hexadecimal strings.
BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
# Signed web tokens and the first line of private key files.
MORE_RULES = (
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("pem", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)


def _literals(parsed) -> set[str]:
    """The texts a pattern can match, with a line break wherever anything may stand."""
    texts = {""}
    for op, value in parsed:
        if op is kind_of.LITERAL:
            part = {chr(value).lower()}
        elif op is kind_of.SUBPATTERN:
            part = _literals(value[-1])
        elif op is kind_of.BRANCH:
            part = set().union(*map(_literals, value[1]))
        elif op is kind_of.MAX_REPEAT and value[:2] == (0, 1):
            part = {""} | _literals(value[2])
        elif op is kind_of.MAX_REPEAT and value[0] > 0:
            part = {x + "\n" for x in _literals(value[2])}
        else:
            part = {"\n"}
        texts = {a + b for a in texts for b in part}
    return texts


def trigram_query(pattern: str) -> list[list[str]]:
    """Trigrams of which every match holds all of one list at least; empty if a match may hold none."""
    lists = {tuple(sorted({run[i:i + 3] for run in text.split("\n") for i in range(len(run) - 2)}))
             for text in _literals(_parser.parse(pattern))}
    return [] if () in lists else [list(x) for x in sorted(lists)]


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The postings (trigram, doc_id) of the given trigrams."""
    held = F.array_compact(F.array(*[F.when(F.contains("lower", F.lit(t)), F.lit(t)) for t in trigrams]))
    # As a column of its own the lower-case text is made once, not once for each trigram.
    return docs.select("doc_id", F.lower("text").alias("lower")).select("doc_id", F.explode(held).alias("trigram"))


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """(doc_id, kinds): the rules whose trigram query each document answers."""
    queries = [(rule.kind, n, t, len(part)) for rule in rules for n, part in enumerate(trigram_query(rule.pattern))
               for t in part]
    wanted = docs.sparkSession.createDataFrame(queries, "kind string, part int, trigram string, size int")
    postings = trigram_index(docs, sorted({q[2] for q in queries})).distinct()
    return (postings.join(F.broadcast(wanted), "trigram")  # as many rows as the rules have trigrams
            .groupBy("doc_id", "kind", "part").agg(F.count(F.lit(1)).alias("found"), F.first("size").alias("size"))
            .where("found = size").groupBy("doc_id").agg(F.collect_set("kind").alias("kinds")))


def can_match(lower: str, rules: list[Rule]) -> Column:
    """Whether the lower-case text in a column answers the trigram query of one of the rules at least."""
    lists = [part for rule in rules for part in trigram_query(rule.pattern)]
    return reduce(or_, [reduce(and_, [F.contains(lower, F.lit(t)) for t in part]) for part in lists], F.lit(False))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _spans(rule: Rule, rank: int) -> Column:
    """Leftmost matches that do not overlap, as structs in code points with the end exclusive.

    The texts between the matches and the matches themselves add up to the
    positions. Matches are summed up in runs first: a list that grew by one
    span at a time would be copied for each match of a long text.
    """
    text, pattern = F.col("text"), F.lit(rule.pattern)
    every = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, pattern, F.lit(0)).alias("hit"),
                         F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("part"))
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")

    def length(x: Column) -> Column:
        return F.length(x["gap"]) + F.coalesce(F.length(x["hit"]), F.lit(0))

    def step(done: Column, x: Column) -> Column:
        start, end = done["at"] + F.length(x["gap"]), done["at"] + length(x)
        span = F.array(F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                                F.lit(rule.kind).alias("kind")))
        good = x["hit"].isNotNull() & (F.length(x["part"]) >= rule.min_chars)
        return F.struct(end.alias("at"), F.when(good, F.concat(done["spans"], span)).otherwise(done["spans"])
                        .alias("spans"))

    def run_starts(runs: Column) -> Column:
        lengths = F.transform(runs, lambda run: F.aggregate(run, F.lit(0), lambda n, x: n + length(x)))
        return F.aggregate(lengths, F.array(F.lit(0)), lambda at, n: F.concat(at, F.array(F.element_at(at, -1) + n)))

    def spans(runs: Column) -> Column:
        return F.flatten(F.zip_with(F.slice(run_starts(runs), 1, F.size(runs)), runs, lambda at, run: F.aggregate(
            run, F.struct(at.alias("at"), none.alias("spans")), step, lambda x: x["spans"])))

    def in_runs(matches: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.floor((F.size(matches) - 1) / RUN)),
                           lambda k: F.slice(matches, (k * RUN + 1).cast("int"), F.lit(RUN)))

    return F.when(text.rlike(rule.pattern), _let(_let(every, in_runs), spans)).otherwise(none)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """(doc_id, spans) for every row of ``docs``; spans are structs (start, rank, end, kind).

    Spans are sorted by start, then by the order of the rules (``rank``).
    A null or empty text has none. Rows that repeat a doc_id, null included,
    are searched each by itself. Other columns are not read.
    """
    own = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    found = candidates(own, rules).withColumnRenamed("doc_id", "candidate")
    ranked = [(rule, rank, bool(trigram_query(rule.pattern))) for rank, rule in enumerate(rules)]
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    everywhere = F.concat(none, *[_spans(rule, rank) for rule, rank, indexed in ranked if not indexed])
    sent = F.when(can_match("lower", [rule for rule, _, indexed in ranked if indexed]), F.col("text"))
    joined = own.withColumn("lower", F.lower("text")).select("doc_id", everywhere.alias("everywhere"), sent.alias("text")) \
        .join(found, F.col("doc_id").eqNullSafe(F.col("candidate")), "left")
    parts = [F.when(F.array_contains("kinds", rule.kind), _spans(rule, rank)).otherwise(none)
             for rule, rank, indexed in ranked if indexed]
    return joined.select("doc_id", F.array_sort(F.concat("everywhere", *parts)).alias("spans"))

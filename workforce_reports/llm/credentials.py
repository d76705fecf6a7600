"""Find credentials in texts by regular expressions, run only where an index of trigrams allows a match.

From each rule's expression follows which trigrams a matching text must hold.  An inverted index lists
the documents of each such trigram; intersecting the lists gives a rule's candidates, and only those
run the expression.  A rule without mandatory trigrams runs over every document.  The index holds
lower-cased ASCII letters, so it never misses a match in either case.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product
from re import _constants as op
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workforce_reports.llm.tables import Scratch, same

LITERALS_AT_MOST = 64


@dataclass(frozen=True)
class SecretRule:
    """An expression (understood alike by Python and Java); a match counts if ``group`` has ``at_least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    at_least: int = 1


RULES = (
    SecretRule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    SecretRule("access", r"AKIA[A-Z0-9]+", 0, 20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)


def _literals(node: tuple) -> set[str] | None:
    """All texts the parsed node can match, lower-cased, or None when they are not a short list."""
    kind, value = node
    if kind is op.LITERAL:
        return {chr(value).lower()}
    if kind is op.SUBPATTERN:
        return _joined([_literals(n) for n in value[3]])
    if kind is op.BRANCH:
        found = [_joined([_literals(n) for n in branch]) for branch in value[1]]
        return None if None in found else set().union(*found)
    if kind is op.MAX_REPEAT and value[1] <= 2:
        once = _joined([_literals(n) for n in value[2]])
        return None if once is None else set().union(*({"".join(p) for p in product(once, repeat=n)} for n in range(value[0], value[1] + 1)))
    return None


def _joined(parts: list[set[str] | None]) -> set[str] | None:
    if None in parts:
        return None
    texts = {"".join(p) for p in product(*parts)} if parts else {""}
    return texts if len(texts) <= LITERALS_AT_MOST else None


def trigram_query(pattern: str) -> list[list[list[str]]]:
    """What a matching text holds: of every clause at least one alternative, with all of its trigrams.

    ``ab(cd|xyz)[0-9]key`` gives ``[[[abc, bcd], [abx, bxy, xyz]], [[key]]]``.  No clause: no trigram is mandatory.
    """
    runs: list[set[str]] = [{""}]
    for node in _parser.parse(pattern):
        texts = _literals(node)
        longer = None if texts is None else _joined([runs[-1], texts])
        if longer is None:
            runs.append(texts or {""})
        else:
            runs[-1] = longer
    return [[sorted({t[i : i + 3] for i in range(len(t) - 2)}) for t in sorted(run)] for run in runs if min(map(len, run)) >= 3]


def trigram_index(docs: DataFrame, trigrams: Sequence[str]) -> DataFrame:
    """The inverted index: a row (trigram, id) for each of the ``trigrams`` that a text of ``docs`` (id, text) holds."""
    lowered = F.lower("text")
    held = F.array_compact(F.array(*[F.when(F.contains(lowered, F.lit(t)), F.lit(t)) for t in trigrams]))
    return docs.select(F.explode(held).alias("trigram"), "id")


def candidates(index: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Rows (id, kinds): the rules whose trigram query a document's postings satisfy."""

    def holds(rule: SecretRule) -> Column:
        def alternative(trigrams: list[str]) -> Column:
            return reduce(Column.__and__, [F.array_contains("held", t) for t in trigrams])

        return reduce(Column.__and__, [reduce(Column.__or__, map(alternative, clause)) for clause in trigram_query(rule.pattern)])

    held = index.groupBy("id").agg(F.collect_set("trigram").alias("held"))
    kinds = F.array_compact(F.array(*[F.when(holds(rule), F.lit(rule.kind)) for rule in rules]))
    return held.select("id", kinds.alias("kinds")).where(F.size("kinds") > 0)


def spans(text: Column, rule: SecretRule) -> Column:
    """The rule's leftmost non-overlapping matches as an array of (start, end, kind), in code points, end exclusive."""
    whole = F.regexp_extract_all(text, F.lit(f"({rule.pattern})"), F.lit(1))
    secret = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    between = F.split(text, rule.pattern, -1)
    parts = F.arrays_zip(F.transform(between, F.length).alias("gap"), F.transform(whole, F.length).alias("size"), F.transform(secret, F.length).alias("counted"))
    none = F.array().cast("array<struct<start:int,end:int,counted:int>>")
    placed = F.aggregate(
        F.slice(parts, 1, F.size(whole)),
        F.struct(F.lit(0).alias("at"), none.alias("found")),
        lambda done, m: F.struct(
            (done.at + m.gap + m.size).alias("at"),
            F.when(m.counted < rule.at_least, done.found)
            .otherwise(F.concat(done.found, F.array(F.struct((done.at + m.gap).alias("start"), (done.at + m.gap + m.size).alias("end"), m.counted.alias("counted")))))
            .alias("found"),
        ),
    )["found"]
    return F.transform(placed, lambda s: F.struct(s.start.alias("start"), s.end.alias("end"), F.lit(rule.kind).alias("kind")))


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (id, secrets) for the documents with findings: an array of (start, end, kind) by start, then rule order.

    Null and empty texts hold nothing.  Rows that repeat an id are read as one document: their findings
    are joined and equal ones count once.  An empty table gives an empty result; other columns are not read.
    """
    scratch = Scratch(docs.sparkSession, "secrets")
    texts = docs.select(docs[key].alias("id"), docs[text].alias("text"))
    indexed = [rule for rule in rules if trigram_query(rule.pattern)]
    full = [rule for rule in rules if rule not in indexed]

    found = []
    if full:
        hit = reduce(Column.__or__, [F.rlike("text", F.lit(rule.pattern)) for rule in full])
        found.append(texts.where(hit).select("id", F.concat(*[spans(F.col("text"), rule) for rule in full]).alias("secrets")))
    if indexed:
        trigrams = sorted({t for rule in indexed for clause in trigram_query(rule.pattern) for alternative in clause for t in alternative})
        chosen = scratch.save(candidates(trigram_index(texts, trigrams), indexed), "candidates")
        nothing = F.array().cast("array<struct<start:int,end:int,kind:string>>")
        checked = [F.when(F.array_contains("c.kinds", rule.kind), spans(F.col("t.text"), rule)).otherwise(nothing) for rule in indexed]
        found.append(texts.alias("t").join(chosen.alias("c"), same(texts, chosen, "id")).select("t.id", F.concat(*checked).alias("secrets")))

    rank = F.array(*[F.lit(rule.kind) for rule in rules])
    ordered = F.array_sort(F.transform(F.flatten(F.collect_list("secrets")), lambda s: F.struct(s.start.alias("start"), F.array_position(rank, s.kind).alias("rank"), s.end.alias("end"), s.kind.alias("kind"))))
    rows = reduce(DataFrame.unionByName, found).where(F.size("secrets") > 0).groupBy("id").agg(ordered.alias("secrets"))
    return rows.select("id", F.array_distinct(F.transform("secrets", lambda s: F.struct(s.start.alias("start"), s.end.alias("end"), s.kind.alias("kind")))).alias("secrets"))

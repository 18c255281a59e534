"""Secret scanning with an incremental ledger of text versions.

Every text is a blob named by its SHA-256. The ledger records which rule
versions have scanned which blobs and what they found, so a later scan reads
only pairs of blob and rule version that are new: unchanged and copied texts
cost nothing, and a changed rule rescans with that rule alone. Findings are
joined back to every document (path) that holds the blob.

The ledger is a folder of files. Each scan reads what is there and appends its own
part, which appears as a whole or not at all, so a failed scan can simply run again.
Give the same folder to later scans, of other tables too, to scan only what changed.
A rule needs a new version whenever its pattern, group or least length changes.

Defined results: null text counts as empty and has no findings; repeated rows
all get theirs; an empty table gives an empty result; other columns are ignored
by the scan and pass through redaction whatever their names.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters are findings."""

    name: str
    version: int
    pattern: str
    group: int
    least: int

    @property
    def key(self) -> str:
        return f"{self.name}@{self.version}"


#: In the order in which findings with the same start are listed.
RULES = (
    Rule("assign", 1, r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", 1, r"AKIA[A-Z0-9]{16,}", 0, 20),
    Rule("hex", 1, r"[0-9a-f]{24,}", 0, 24),
)

FINDINGS = "array<struct<rule:string,spans:array<struct<start:int,end:int>>>>"


#: Findings of a text that are handled together, so that the work does not grow with the square of their number.
CHUNK = 256


def _bound(value: Column, use) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _chunks(items: Column) -> Column:
    """The items of an array that is not empty, in arrays of up to CHUNK."""
    last = F.floor((F.size(items) - 1) / CHUNK).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(items, i * CHUNK + 1, CHUNK))


def blob_id(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def rule_spans(text: Column, rule: Rule) -> Column:
    """Spans of a rule's findings in a text, in code points, end exclusive.

    Splitting at the pattern gives the text between the matches, so adding up
    lengths of gaps and matches gives each match its place.
    """
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.transform(F.split(text, rule.pattern), F.char_length).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.char_length).alias("hit"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.char_length).alias("group"),
    )
    none = F.expr("cast(array() as array<struct<start:int,end:int>>)")

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + part["gap"]
        end = start + F.coalesce(part["hit"], F.lit(0))
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        found = F.when(part["group"] >= rule.least, F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct(end.alias("at"), found.alias("spans"))

    def add_chunk(state: Column, chunk: Column) -> Column:
        inner = F.aggregate(chunk, F.struct(state["at"].alias("at"), none.alias("spans")), add)
        return _bound(inner, lambda s: F.struct(s["at"].alias("at"), F.concat(state["lists"], F.array(s["spans"])).alias("lists")))

    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<array<struct<start:int,end:int>>>)").alias("lists"))
    found = _bound(parts, lambda p: F.aggregate(_chunks(p), start, add_chunk, lambda s: F.flatten(s["lists"])))
    return F.when(text.rlike(rule.pattern), found).otherwise(none)


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger in a folder; a new one if nothing is there."""
    new = spark.createDataFrame([], f"blob_id string, findings {FINDINGS}")
    new.write.mode("ignore").parquet(folder)
    return spark.read.schema(new.schema).parquet(folder)


def scan_new_blobs(docs: DataFrame, folder: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan what the ledger in ``folder`` has not seen, append it there, and return the whole ledger.

    A ledger row holds a blob and, for each rule version that scanned it in that
    scan, the spans found (none included).
    """
    ledger = read_ledger(docs.sparkSession, folder)
    blobs = docs.select(blob_id(F.col("text")).alias("blob_id"), F.coalesce("text", F.lit("")).alias("body")).distinct()
    seen = ledger.groupBy("blob_id").agg(F.flatten(F.collect_list("findings.rule")).alias("seen"))
    to_do = F.array_except(F.array(*[F.lit(r.key) for r in rules]), F.coalesce("seen", F.expr("cast(array() as array<string>)")))
    unseen = blobs.join(seen, "blob_id", "left").select("blob_id", "body", to_do.alias("to_do")).where(F.size("to_do") > 0)
    scans = [
        F.when(F.array_contains("to_do", r.key), F.struct(F.lit(r.key).alias("rule"), rule_spans(F.col("body"), r).alias("spans")))
        for r in rules
    ]
    part = unseen.select("blob_id", F.filter(F.array(*scans), F.isnotnull).cast(FINDINGS).alias("findings"))
    part.write.mode("append").option("compression", "zstd").parquet(folder)
    return read_ledger(docs.sparkSession, folder)


def findings_by_document(docs: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = RULES, columns: str = "*") -> DataFrame:
    """Each row of ``docs`` (or one of its columns) as ``row``, with ``found``: array of (start, place of the rule in ``rules``, rule, end), in order.

    Only blobs with findings by these rule versions are joined. Scans that ran side by side may both hold a blob.
    """
    keys = F.array(*[F.lit(r.key) for r in rules])
    held = (
        ledger.select("blob_id", F.explode("findings").alias("f"))
        .where(F.array_contains(keys, F.col("f.rule")) & (F.size("f.spans") > 0))
        .select("blob_id", (F.array_position(keys, F.col("f.rule")) - 1).cast("int").alias("no"), F.col("f.spans").alias("spans"))
        .groupBy("blob_id")
        .agg(F.collect_set(F.struct("no", "spans")).alias("by_rule"))
    )
    names = F.array(*[F.lit(r.name) for r in rules])
    flat = F.flatten(
        F.transform(
            "by_rule",
            lambda b: F.transform(
                b["spans"],
                lambda s: F.struct(s["start"].alias("start"), b["no"].alias("no"), names[b["no"]].alias("rule"), s["end"].alias("end")),
            ),
        )
    )
    rows = docs.select(F.struct(columns).alias("row"), blob_id(F.col("text")).alias("blob_id"))
    nothing = F.expr("cast(array() as array<struct<start:int,no:int,rule:string,end:int>>)")
    return rows.join(held, "blob_id", "left").select("row", F.coalesce(F.array_sort(flat), nothing).alias("found"))


def listed(found: Column) -> Column:
    """Findings as text: rule:start:end, comma-joined."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["rule"], s["start"], s["end"])), ",")


def redacted(text: Column, found: Column, mark: str = "[secret]") -> Column:
    """The text with every finding replaced; overlapping findings are replaced as one."""

    def cut_chunk(state: Column, chunk: Column) -> Column:
        begin = state["at"]
        section = F.substring(text, begin + 1, F.array_max(F.transform(chunk, lambda s: s["end"])) - begin)

        def cut_section(section: Column) -> Column:
            def cut(inner: Column, s: Column) -> Column:
                gap = F.substring(section, inner["at"] - begin + 1, s["start"] - inner["at"])
                out = F.when(s["start"] >= inner["at"], F.concat(inner["out"], gap, F.lit(mark))).otherwise(inner["out"])
                return F.struct(out.alias("out"), F.greatest(inner["at"], s["end"]).alias("at"))

            return F.aggregate(chunk, F.struct(F.lit("").alias("out"), begin.alias("at")), cut)

        done = _bound(section, cut_section)
        return _bound(done, lambda d: F.struct(F.concat(state["out"], F.array(d["out"])).alias("out"), d["at"].alias("at")))

    start = F.struct(F.expr("cast(array() as array<string>)").alias("out"), F.lit(0).alias("at"))
    rest = F.aggregate(
        _chunks(found), start, cut_chunk,
        lambda s: F.concat(F.array_join(s["out"], ""), F.substring(text, s["at"] + 1, F.char_length(text))),
    )
    return F.when(F.size(found) > 0, rest).otherwise(text)


def secret_findings(docs: DataFrame, folder: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document: doc_id, findings per rule, digest of their list and the list. ``folder`` holds the ledger."""
    docs = docs.select("doc_id", "text")
    ledger = scan_new_blobs(docs, folder, rules)
    found = F.col("found")
    counts = [F.expr(f"size(filter(found, s -> s.rule = '{r.name}'))").cast("long").alias(f"n_{r.name}") for r in rules]
    return (
        findings_by_document(docs, ledger, rules, "doc_id")
        .select(F.col("row.doc_id").alias("doc_id"), *counts, listed(found).alias("spans"))
        .select("doc_id", *[f"n_{r.name}" for r in rules], F.sha2("spans", 256).alias("base_sha256"), "spans")
    )


def without_secrets(docs: DataFrame, folder: str) -> DataFrame:
    """All documents, secrets in their texts replaced, other columns as given (n_chars, if there, counted anew)."""
    ledger = scan_new_blobs(docs, folder)
    out = findings_by_document(docs, ledger).select("row", redacted(F.col("row.text"), F.col("found")).alias("clean"))
    new = {"text": F.col("clean"), "n_chars": F.char_length("clean").cast(dict(docs.dtypes).get("n_chars", "long"))}
    return out.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])

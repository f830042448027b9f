"""Spelling variants of names and departments.

Raw text is first reduced to its distinct values with their row counts (a
partial aggregation), and only those distinct values go through the Python
normalizer; the results are joined or re-aggregated on the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leavewise.functions.text import folded_text, normalized_text
from leavewise.schemas import RECORD_COLUMNS
from leavewise.sources.storage import materialize

# Short words skipped when forming a department's initials.
CONNECTIVES = ["a", "as", "da", "das", "de", "do", "dos", "e", "o", "os"]


def department_name_variants(raw: DataFrame) -> DataFrame:
    """Raw department spellings grouped by normalized form (NFC, trimmed,
    spaces collapsed, lower case), with the variants of each."""
    spellings = raw.where(F.col("department").isNotNull()).groupBy("department").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    keyed = spellings.withColumn("normalized", normalized_text(F.col("department")))
    return keyed.groupBy("normalized").agg(
        F.sort_array(F.collect_list("department")).alias("variants"),
        F.count(F.lit(1)).alias("variant_count"),
        F.sum("_rows").cast("long").alias("row_count"),
    )


def normalized_employee_hours(silver: DataFrame) -> DataFrame:
    """Gold totals per employee id, normalized name and normalized department.

    Silver is first aggregated per exact (id, name, department), keeping sums,
    counts and extremes; names are normalized on those rows only, and the
    partial results are combined per normalized key.
    """
    exact = silver.groupBy("employee_id", "employee_name", "department").agg(
        F.sum("hours").alias("_h"),
        F.sum("absences").alias("_a"),
        F.count(F.lit(1)).alias("_n"),
        F.max("hours").alias("_max"),
        F.min("hours").alias("_min"),
    )
    keyed = exact.select(
        "employee_id",
        normalized_text(F.col("employee_name")).alias("employee_name"),
        normalized_text(F.col("department")).alias("department"),
        "_h", "_a", "_n", "_max", "_min",
    )
    g = keyed.groupBy("employee_id", "employee_name", "department").agg(
        F.sum("_h").alias("total_worked_hours"),
        F.sum("_a").cast("long").alias("total_absences"),
        F.sum("_n").alias("_count"),
        F.max("_max").alias("max_hours_in_period"),
        F.min("_min").alias("min_hours_in_period"),
    )
    return g.select(
        "employee_id", "employee_name", "department", "total_worked_hours", "total_absences",
        (F.col("total_worked_hours") / F.col("_count")).alias("avg_hours_per_period"),
        "max_hours_in_period", "min_hours_in_period",
    )


def _initials(folded) -> F.Column:
    words = F.filter(F.split(folded, " "), lambda w: ~w.isin(*CONNECTIVES) & (F.length(w) > 0))
    return F.array_join(F.transform(words, lambda w: F.substring(w, 1, 1)), "")


def department_text_matching(raw: DataFrame, departments: DataFrame, max_distance: int = 2) -> DataFrame:
    """Map each raw department spelling to a department of the tree.

    Matching runs on folded text (normalized, accents removed). In order:
    'exact' when the folded spelling equals a folded department name;
    'abbreviation' when it equals the initials of a department's words (or a
    department name starts with it and it is at least three letters);
    'fuzzy' when a department name is within ``max_distance`` edits; otherwise
    'unmatched' with a null dept_id. A spelling that fits several departments
    equally well is 'ambiguous', with a null dept_id too. Names are cut into one
    piece more than there may be edits, so a close spelling holds some piece
    unchanged. Candidates come from equi-joins on those
    keys, never from pairing every spelling with every department; the
    department table is small and fixed, so it is broadcast.

    Columns: department (raw), folded, dept_id, dept_name, method, distance,
    row_count.
    """
    # Distinct spellings (with the Python fold applied once) feed every
    # candidate join, so they are computed once and materialized.
    spellings = materialize(raw.where(F.col("department").isNotNull()).groupBy("department").agg(
        F.count(F.lit(1)).cast("long").alias("row_count")
    ).withColumn("folded", folded_text(F.col("department"))))
    depts = departments.select("dept_id", "dept_name").withColumn("_dfold", folded_text(F.col("dept_name")))
    depts = F.broadcast(materialize(depts.withColumn("_init", _initials(F.col("_dfold")))))

    pieces = max_distance + 1
    size = F.length("_dfold")
    begin = [F.floor(size * i / pieces) for i in range(pieces + 1)]
    cut = F.array(*[F.substring(F.col("_dfold"), (a + 1).cast("int"), (b - a).cast("int")) for a, b in zip(begin, begin[1:])])
    dk = materialize(depts.select("dept_id", "dept_name", "_dfold", F.explode(F.array_distinct(cut)).alias("_k")))
    # One row with the lengths that pieces and close spellings can have.
    lengths = dk.agg(F.collect_set(F.length("_k")).alias("k"), F.max(F.length("_dfold")).alias("most")).first()

    cand_exact = spellings.join(depts, F.col("folded") == F.col("_dfold")).select(
        "department", "dept_id", "dept_name", F.lit("exact").alias("method"), F.lit(0).alias("distance"),
        F.lit(0).alias("_rank"),
    )
    # Abbreviations: the initials of a department's words, or a leading part
    # (three letters or more) of its name; both are equi-joins, the prefixes
    # listed from the small department table.
    stripped = spellings.select("department", F.regexp_replace("folded", r"[ .]", "").alias("_abbr"),
                                F.regexp_replace("folded", r"\.", "").alias("_prefix"))
    by_initials = stripped.join(depts.where(F.length("_init") >= 2), F.col("_abbr") == F.col("_init"))
    prefixes = depts.select(
        "dept_id", "dept_name",
        F.explode(F.sequence(F.lit(3), F.length("_dfold"))).alias("_len"), "_dfold",
    ).select("dept_id", "dept_name", F.expr("substring(_dfold, 1, _len)").alias("_p"))
    by_prefix = stripped.join(F.broadcast(prefixes), F.col("_prefix") == F.col("_p"))
    cand_abbrev = by_initials.select("department", "dept_id", "dept_name").unionByName(
        by_prefix.select("department", "dept_id", "dept_name")
    ).select(
        "department", "dept_id", "dept_name", F.lit("abbreviation").alias("method"),
        F.lit(None).cast("int").alias("distance"), F.lit(1).alias("_rank"),
    )
    close = spellings.where(F.length("folded") <= (lengths.most or 0) + max_distance)
    parts = F.flatten(F.array(F.array().cast("array<string>"), *[F.transform(
        F.sequence(F.lit(1), F.greatest(F.length("folded") - n + 1, F.lit(1))),
        lambda i, n=n: F.substring(F.col("folded"), i, F.lit(n))) for n in lengths.k]))
    sk = close.select("department", "folded", F.explode(F.array_distinct(parts)).alias("_k"))
    fuzzy = sk.join(F.broadcast(dk), "_k").select(
        "department", "dept_id", "dept_name", F.levenshtein("folded", "_dfold").alias("distance")
    ).where(F.col("distance") <= max_distance).distinct().select(
        "department", "dept_id", "dept_name", F.lit("fuzzy").alias("method"), "distance", F.lit(2).alias("_rank"),
    )
    cands = cand_exact.unionByName(cand_abbrev).unionByName(fuzzy)
    fits = cands.groupBy("department", "_rank", F.coalesce("distance", F.lit(0)).alias("_d")).agg(
        F.countDistinct("dept_id").alias("_n"), F.min(F.struct("dept_id", "dept_name", "method", "distance")).alias("_m"))
    one = F.col("_n") == 1
    best = fits.groupBy(F.col("department").alias("_sp")).agg(F.min(F.struct(
        "_rank", "_d", F.when(one, F.col("_m.dept_id")).alias("dept_id"), F.when(one, F.col("_m.dept_name")).alias("dept_name"),
        F.when(one, F.col("_m.method")).otherwise("ambiguous").alias("method"),
        F.when(one, F.col("_m.distance")).alias("distance"))).alias("_best"))
    out = spellings.join(best, F.col("department") == F.col("_sp"), "left")
    return out.select(
        "department", "folded",
        F.col("_best.dept_id").alias("dept_id"), F.col("_best.dept_name").alias("dept_name"),
        F.coalesce(F.col("_best.method"), F.lit("unmatched")).alias("method"),
        F.col("_best.distance").alias("distance"), "row_count",
    )


def missing_employee_id_matches(bronze: DataFrame, current: DataFrame, departments: DataFrame) -> DataFrame:
    """Bronze rows without an employee id, each with the number of current
    employees it may belong to and, when that is one, the employee's id.

    Candidates have the record's name; if several do and some are in the
    department that the record names, only those count. Names and departments
    are compared normalized. Candidates are counted per name and per name and
    department before they meet the records, so a frequent name makes no pairs.
    """
    named = current.join(departments.select("dept_id", "dept_name"), "dept_id", "left").groupBy(
        "employee_name", "dept_name"
    ).agg(F.count(F.lit(1)).alias("n"), F.min("employee_id").alias("id"))
    named = named.select(normalized_text("employee_name").alias("_name"), normalized_text("dept_name").alias("_dept"), "n", "id")
    named = named.where("_name != ''")
    by_name = named.groupBy("_name").agg(F.sum("n").alias("_all"), F.min("id").alias("_any_id"))
    by_dept = named.where("_dept IS NOT NULL").groupBy("_name", "_dept").agg(
        F.sum("n").alias("_near"), F.min("id").alias("_near_id"))
    rows = bronze.where("employee_id IS NULL").withColumn("_name", normalized_text("employee_name")).withColumn(
        "_dept", normalized_text("department"))
    found = rows.join(by_name, "_name", "left").join(by_dept, ["_name", "_dept"], "left")
    narrowed = F.col("_near").isNotNull()
    count = F.coalesce("_near", "_all", F.lit(0)).cast("long")
    return found.select(
        *RECORD_COLUMNS[1:], count.alias("candidates"),
        F.when(count == 1, F.when(narrowed, F.col("_near_id")).otherwise(F.col("_any_id"))).alias("matched_employee_id"))

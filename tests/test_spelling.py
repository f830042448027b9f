"""Department spellings: variants group by normalized text, and raw
spellings map to the department tree."""

from __future__ import annotations

import datetime as dt
import unicodedata

from leavewise.functions.text import fold_spelling, normalize_spelling
from leavewise.operators.spelling import department_name_variants, department_text_matching
from leavewise.schemas import LEAVE_RECORDS_SCHEMA


def _raw(spark, departments):
    # Made-up records that differ only in how the department is typed.
    t = dt.datetime(2024, 1, 1)
    rows = [(i, "N", d, dt.date(2024, 1, 1), dt.date(2024, 1, 2), 0, "ativo", t, "f")
            for i, d in enumerate(departments)]
    return spark.createDataFrame(rows, LEAVE_RECORDS_SCHEMA)


def test_normalization_rules():
    decomposed = unicodedata.normalize("NFD", "Manutenção")
    assert normalize_spelling("  Manutenção \t  Norte ") == "manutenção norte"
    assert decomposed != "Manutenção"
    assert normalize_spelling(decomposed) == normalize_spelling("MANUTENÇÃO") == "manutenção"
    assert normalize_spelling("Manutencao") != normalize_spelling("Manutenção")
    assert fold_spelling("Manutenção") == fold_spelling("manutencao") == "manutencao"
    assert normalize_spelling(None) is None


def test_variants_group_case_space_and_unicode_form(spark):
    raw = _raw(spark, ["Logística", " LOGÍSTICA", "Logística  ", "Logistica", None])
    got = {r.normalized: (r.variant_count, r.row_count) for r in department_name_variants(raw).collect()}
    assert got == {"logística": (3, 3), "logistica": (1, 1)}


def test_text_matching(spark):
    depts = spark.createDataFrame(
        [(20, "Engenharia de Software", 3, None), (22, "Segurança da Informação", 3, None),
         (12, "Manutenção", 2, None), (10, "Logística", 2, None)],
        "dept_id bigint, dept_name string, parent_dept_id bigint, cost_center string",
    )
    raw = _raw(spark, ["logistica", "SI", "Manut.", "Engenharia de Sofware", "N/A", "-"])
    got = {r.department: (r.dept_id, r.method) for r in department_text_matching(raw, depts).collect()}
    assert got == {
        "logistica": (10, "exact"),
        "SI": (22, "abbreviation"),
        "Manut.": (12, "abbreviation"),
        "Engenharia de Sofware": (20, "fuzzy"),
        "N/A": (None, "unmatched"),
        "-": (None, "unmatched"),
    }

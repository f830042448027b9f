"""The command line lists queries and writes a query's rows."""

from __future__ import annotations

from leavewise.__main__ import main, published_queries


def test_query_command_writes_rows(spark, sf001, tmp_path):
    out = tmp_path / "gaps"
    main(["query", "leave_gaps", "--tables", sf001, "--out", str(out)])
    assert spark.read.parquet(str(out)).count() > 0


def test_readme_lists_every_published_query():
    import re
    from pathlib import Path

    readme = (Path(__file__).resolve().parents[1] / "README.md").read_text(encoding="utf-8")
    section = readme.split("## Published queries")[1].split("\n## ")[0]
    listed = set(re.findall(r"`([a-z_]+)`", section)) - {"python"}
    assert listed == set(published_queries())

"""Management chains and the department tree.

Chains are followed with iterative joins, one round per step (or per doubled
step), each round a distributed join of the frontier with the parent links.
Lineage is cut after every round with ``checkpoint()`` into the session's
checkpoint folder, so long chains neither grow the plan nor depend on lost
executors' shuffle files. The number of rounds is bounded by the chain length
(its logarithm for depth), never by the data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leavewise.operators.calendar import employee_spans, headcount_runs
from leavewise.sources.storage import materialize as _cut


def parent_links(current: DataFrame) -> DataFrame:
    """(node, parent): each current employee with its manager when the manager
    is a current employee too, else a null parent (the chain stops there)."""
    ids = current.select(F.col("employee_id").alias("_mid"))
    return current.join(ids, F.col("manager_id") == F.col("_mid"), "left").select(
        F.col("employee_id").alias("node"), F.col("_mid").alias("parent")
    )


def chain_tops(links: DataFrame) -> DataFrame:
    """For every node: steps to the end of its parent chain (``depth``), the
    node it ends at (``top``) and whether the chain runs into a cycle.

    Pointer doubling: every unresolved node jumps to its pointer's pointer, so
    a chain of length d resolves in about log2(d) rounds. While acyclic
    unresolved nodes remain, each round resolves at least one more node; when
    a round resolves none, the nodes left unresolved are exactly those whose
    chain enters a cycle.
    """
    state = links.select(
        "node",
        F.coalesce(F.col("parent"), F.col("node")).alias("ptr"),
        F.when(F.col("parent").isNull(), 0).otherwise(1).alias("dist"),
        F.col("parent").isNull().alias("done"),
    )
    state = _cut(state)
    pending = state.where(~F.col("done")).count()
    while pending:
        jump = state.select(
            F.col("node").alias("_j"), F.col("ptr").alias("_jptr"),
            F.col("dist").alias("_jdist"), F.col("done").alias("_jdone"),
        )
        active = state.where(~F.col("done")).join(jump, F.col("ptr") == F.col("_j")).select(
            "node", F.col("_jptr").alias("ptr"), (F.col("dist") + F.col("_jdist")).alias("dist"),
            F.col("_jdone").alias("done"),
        )
        state = _cut(state.where(F.col("done")).unionByName(active))
        left = state.where(~F.col("done")).count()
        if left == pending:
            break
        pending = left
    return state.select(
        "node",
        F.when(F.col("done"), F.col("dist")).cast("int").alias("depth"),
        F.when(F.col("done"), F.col("ptr")).alias("top"),
        (~F.col("done")).alias("in_cycle"),
    )


def org_reporting_depth(current: DataFrame) -> DataFrame:
    """Per current employee: manager_id, depth in the management chain, the top
    manager reached and whether the chain runs into a reporting cycle."""
    tops = chain_tops(parent_links(current))
    return current.select("employee_id", "manager_id").join(
        tops, F.col("employee_id") == F.col("node")
    ).select(
        "employee_id", "manager_id", "depth", F.col("top").alias("top_manager_id"), "in_cycle"
    )


def ancestor_closure(links: DataFrame) -> DataFrame:
    """(node, ancestor) for every node reached by following parent links from
    node; a node is never its own ancestor, even inside a cycle.

    Path doubling: ``jumps`` holds each node's ancestor 2^k steps up and
    ``closure`` all ancestors 1..2^k steps up; one round extends the closure
    to 2^(k+1) steps by joining the jumps with the closure, and doubles the
    jumps. A chain of length d needs about log2(d) rounds. When a round adds
    no pair, every walk has ended or closed a cycle, so the closure is
    complete.
    """
    jumps = links.where(F.col("parent").isNotNull()).select("node", F.col("parent").alias("up"))
    jumps = _cut(jumps)
    closure = _cut(jumps.select("node", F.col("up").alias("ancestor")).where(F.col("ancestor") != F.col("node")))
    size = closure.count()
    while True:
        hop = jumps.select(F.col("node").alias("_n"), F.col("up").alias("_m"))
        further = hop.join(closure, F.col("_m") == F.col("node")).select(
            F.col("_n").alias("node"), "ancestor"
        ).where(F.col("ancestor") != F.col("node"))
        grown = _cut(closure.unionByName(further).distinct())
        new_size = grown.count()
        closure = grown
        if new_size == size:
            break
        size = new_size
        jumps = _cut(hop.join(jumps, F.col("_m") == F.col("node")).select(F.col("_n").alias("node"), "up"))
    return closure


def _jumps(links: DataFrame) -> DataFrame:
    return links.select(F.col("node").alias("_j"), F.col("up").alias("_up"))


def tree_totals(links: DataFrame, values: list[str]) -> DataFrame:
    """Per ``node``, each of the columns ``values`` added up over the node and
    everything below it. ``links`` has ``node``, ``parent`` (null at the top) and
    the values, and no cycles.

    Each node holds the total of its next 2^k levels. A round adds to it the
    totals of the nodes 2^k levels below, combined before they are shuffled, and
    doubles k, so there is one row per node and a chain of length d takes about
    log2(d) rounds."""
    state = _cut(links.select("node", F.col("parent").alias("up"), *values))
    while state.where("up IS NOT NULL").head(1):
        below = state.where("up IS NOT NULL").groupBy(F.col("up").alias("_n")).agg(*[F.sum(v).alias(f"_{v}") for v in values])
        state = _cut(state.join(below, F.col("node") == F.col("_n"), "left").join(_jumps(state), F.col("up") == F.col("_j"), "left").select(
            "node", F.col("_up").alias("up"), *[(F.col(v) + F.coalesce(f"_{v}", F.lit(0))).alias(v) for v in values]))
    return state.drop("up")


def cycle_members(links: DataFrame) -> DataFrame:
    """``node`` and ``cycle`` (its smallest member) for each node that is above itself."""
    tops = chain_tops(links)
    state = links.join(tops.where("in_cycle").select(F.col("node").alias("_t")), F.col("node") == F.col("_t")).select(
        "node", F.col("parent").alias("up"), F.least("node", "parent").alias("cycle"))
    state, reach = _cut(state), 1
    size = state.count()
    # After at least as many steps as there are nodes, every chain has entered its cycle and been round it.
    while reach < size:
        further = state.select(F.col("node").alias("_j"), F.col("up").alias("_up"), F.col("cycle").alias("_c"))
        state = _cut(state.join(further, F.col("up") == F.col("_j")).select(
            "node", F.col("_up").alias("up"), F.least("cycle", "_c").alias("cycle")))
        reach *= 2
    inside = state.select(F.col("up").alias("_m")).distinct()
    return _cut(state.join(inside, F.col("node") == F.col("_m")).select("node", "cycle"))


def manager_team_hours(current: DataFrame, silver: DataFrame) -> DataFrame:
    """Per current employee with direct reports: direct and all reports and
    the silver periods and hours of its whole reporting tree.

    Members of a reporting cycle are above each other and above all trees that
    hang from it: each has the total of the whole cycle without its own share.
    """
    values = ["_reports", "_periods", "_hours"]
    per_emp = silver.groupBy(F.col("employee_id").cast("long").alias("_r")).agg(
        F.count(F.lit(1)).alias("_periods"), F.sum("hours").alias("_hours")
    )
    links = _cut(parent_links(current).join(per_emp, F.col("node") == F.col("_r"), "left").select(
        "node", "parent", F.lit(1).cast("long").alias("_reports"), F.coalesce("_periods", F.lit(0)).alias("_periods"),
        F.coalesce("_hours", F.lit(0.0)).alias("_hours")))
    cycles = cycle_members(links.select("node", "parent")).select(F.col("node").alias("_m"), "cycle")
    cut = links.join(cycles, F.col("node") == F.col("_m"), "left")
    own = cut.select("node", "cycle", *[F.col(v).alias(f"{v}_own") for v in values])
    totals = tree_totals(cut.withColumn("parent", F.when(F.col("cycle").isNull(), F.col("parent"))), values)
    totals = _cut(totals.join(own, "node"))
    whole = totals.where("cycle IS NOT NULL").groupBy("cycle").agg(*[F.sum(v).alias(f"{v}_all") for v in values])
    team = totals.join(whole, "cycle", "left").select(
        F.col("node").alias("_a"), *[(F.coalesce(f"{v}_all", v) - F.col(f"{v}_own")).alias(v) for v in values])
    direct = current.where(F.col("manager_id").isNotNull()).groupBy(
        F.col("manager_id").alias("_m")
    ).agg(F.count(F.lit(1)).alias("direct_reports"))
    return direct.join(team, F.col("_m") == F.col("_a")).select(
        F.col("_m").alias("manager_id"), "direct_reports", F.col("_reports").cast("long").alias("all_reports"),
        F.col("_periods").cast("long").alias("team_periods"), F.col("_hours").alias("team_hours"),
    )


def department_tree_hours(silver: DataFrame, current: DataFrame, departments: DataFrame) -> DataFrame:
    """Silver hours per department of the employee's current registry row,
    rolled up through the department tree to every ancestor.

    The department table has a fixed, small size, so it is broadcast to the
    joins; silver is aggregated per employee before it meets the registry.
    """
    depts = F.broadcast(departments.select("dept_id", "dept_name", "parent_dept_id"))
    per_emp = silver.groupBy(F.col("employee_id").cast("long").alias("_eid")).agg(
        F.count(F.lit(1)).alias("_p"), F.sum("hours").alias("_h")
    )
    emp_dept = current.select(F.col("employee_id").alias("_cid"), F.col("dept_id").alias("_cd")).where(
        F.col("_cd").isNotNull()
    )
    own = per_emp.join(emp_dept, F.col("_eid") == F.col("_cid")).groupBy(F.col("_cd").alias("_od")).agg(
        F.sum("_p").cast("long").alias("own_periods"), F.sum("_h").alias("own_hours")
    )
    links = departments.select(F.col("dept_id").alias("node"), F.col("parent_dept_id").alias("parent"))
    closure = ancestor_closure(links)
    depth = closure.groupBy(F.col("node").alias("_dn")).agg(F.count(F.lit(1)).cast("int").alias("_depth"))
    base = depts.join(own, F.col("dept_id") == F.col("_od"), "left").select(
        "dept_id", "dept_name",
        F.coalesce(F.col("own_periods"), F.lit(0)).cast("long").alias("own_periods"),
        F.coalesce(F.col("own_hours"), F.lit(0.0)).alias("own_hours"),
    )
    rolled = closure.join(
        base.select(F.col("dept_id").alias("_bd"), F.col("own_hours").alias("_bh")),
        F.col("node") == F.col("_bd"),
    ).groupBy(F.col("ancestor").alias("_ra")).agg(F.sum("_bh").alias("_desc_hours"))
    return (
        base.join(depth, F.col("dept_id") == F.col("_dn"), "left")
        .join(rolled, F.col("dept_id") == F.col("_ra"), "left")
        .select(
            "dept_id", "dept_name",
            F.coalesce(F.col("_depth"), F.lit(0)).cast("int").alias("depth"),
            "own_periods", "own_hours",
            (F.col("own_hours") + F.coalesce(F.col("_desc_hours"), F.lit(0.0))).alias("subtree_hours"),
        )
    )


def team_absence_days(current: DataFrame, silver: DataFrame, share: float = 0.5) -> DataFrame:
    """Days on which at least ``share`` of a manager's direct reports (team of
    two or more) are on leave at once.

    Periods merge into spans per employee before they meet the registry. The
    counts of reports away come as runs of days from ``headcount_runs``; only
    runs that reach the share are expanded into days, after all joins and sorts.
    """
    team = current.where(F.col("manager_id").isNotNull()).select(
        F.col("employee_id").alias("_eid"), F.col("manager_id").alias("_mgr")
    )
    size = team.groupBy(F.col("_mgr").alias("manager_id")).agg(F.count(F.lit(1)).alias("team_size")).where(
        F.col("team_size") >= 2
    )
    spans = employee_spans(silver.select(
        F.col("employee_id").cast("long").alias("employee_id"), "vacation_start", "vacation_end"), [])
    reports = spans.join(team, F.col("employee_id") == F.col("_eid")).select("_mgr", "span_start", "span_end")
    runs = headcount_runs(reports, ["_mgr"]).withColumnRenamed("employees", "on_leave")
    j = runs.join(size, F.col("_mgr") == F.col("manager_id"))
    return j.where(F.col("on_leave") >= F.lit(share) * F.col("team_size")).select(
        "manager_id", F.explode(F.sequence("from_day", "to_day")).alias("leave_date"), "team_size", "on_leave",
        (F.col("on_leave") / F.col("team_size")).alias("away_share"),
    )

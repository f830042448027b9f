"""Reporting trees with cycles against a walk up from every employee."""

import random

from leavewise.operators.hierarchy import manager_team_hours


def expected(managers, hours):
    teams = {m: set() for m in managers.values() if m in managers}
    for employee in managers:
        seen, at = set(), managers[employee]
        while at in managers and at not in seen:
            if at != employee:
                teams[at].add(employee)
            seen.add(at)
            at = managers[at]
    direct = lambda m: sum(x == m for x in managers.values())
    return sorted((m, direct(m), len(team), sum(len(hours.get(e, [])) for e in team), float(sum(sum(hours.get(e, [])) for e in team)))
                  for m, team in teams.items())


def test_team_hours_with_cycles(spark):
    chance = random.Random(2)
    managers = {i: chance.randrange(i) if i else None for i in range(60)}
    # A cycle of three with trees below it, one who reports to themself, a long chain, and an unknown manager.
    managers |= {100: 101, 101: 102, 102: 100, 103: 100, 104: 103, 105: 104, 110: 110, 111: 110, 120: 999}
    managers |= {200 + i: 199 + i if i else 105 for i in range(20)}
    hours = {i: [8.0 * chance.randrange(9) for _ in range(chance.randrange(4))] for i in managers}
    current = spark.createDataFrame(list(managers.items()), "employee_id long, manager_id long")
    silver = spark.createDataFrame([(i, h) for i, own in hours.items() for h in own] + [(None, 8.0)], "employee_id int, hours double")
    assert sorted(map(tuple, manager_team_hours(current, silver).collect())) == expected(managers, hours)
    assert manager_team_hours(current.limit(0), silver).count() == 0

"""Demand figures for outsiders, and survey answers joined with earlier searches, against plain loops."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from datetime import datetime
from pathlib import Path

import pytest

from searchlake import jobs, tables
from searchlake.operators.hierarchy import resolve_hierarchy
from tests.conftest import data_dir


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_every_released_area_has_ten_users(spark, name):
    folder = os.path.join(data_dir(), name)
    areas = {r.geographyId: r for r in resolve_hierarchy(tables.geography(spark, folder)).where("country IS NOT NULL").collect()}
    groups = defaultdict(set)
    for r in tables.search_logs(spark, folder).select("searchId", "userId", "brokerID", "brokerIDs", "areaIDs").collect():
        if r.userId is not None and r.brokerID is None and not r.brokerIDs:
            for area in set(r.areaIDs or []) & areas.keys():
                groups[area].add((r.searchId, r.userId))
    want = {}
    for area in sorted(areas, key=lambda a: -areas[a].depth):
        users = {user for _, user in groups[area]}
        if len(users) >= 10:
            want[area] = (len(groups[area]), len(users))
        elif areas[area].depth:
            groups[areas[area].parentId] |= groups[area]
    found = jobs.anonymous_area_demand(spark, folder).collect()
    assert len(found) == len(want) and {r.geographyId: (r.searches, r.users) for r in found} == want

"""Each job with a reference query returns exactly the reference's rows (as a multiset)."""

import re

import pytest

from loomworks.plans import jobs
from loomworks.plans import reference_sql

from tests.compare import compare, duck_with_sources

NAMES = [
    m.lower()[: -len("_SQL")]
    for m in re.findall(r"^([A-Z_]+_SQL) = ", open(reference_sql.__file__).read(), re.M)
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, data_dir, scratch, name, folder):
    import os

    source_dir = os.path.join(data_dir, folder)
    if not os.path.isdir(source_dir):
        pytest.skip(f"no {folder} folder")
    con = duck_with_sources(source_dir)
    result = compare(getattr(jobs, name)(spark, source_dir), con, getattr(reference_sql, name.upper() + "_SQL"), scratch)
    assert result["ok"], result

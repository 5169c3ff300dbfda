"""Jobs compared with the DuckDB SQL that states their result."""

import os

import pytest

from talentlake.jobs import pages, postings
from talentlake.jobs import reference_sql as R

from compare import assert_same, duck


GOLD_CASES = [
    (postings.build_gold, R.GOLD_SQL),
    (postings.gold_substring_skills, R.GOLD_SUBSTRING_SKILLS_SQL),
    (postings.gold_skilled_only, R.GOLD_SKILLED_ONLY_SQL),
    (postings.skills_by_description, R.SKILLS_PER_DESCRIPTION_SQL),
    (postings.count_by_skill, R.SKILL_COUNTS_SQL),
    (postings.skill_pairs, R.SKILL_PAIR_COUNTS_SQL),
    (postings.top_skills_by_title, R.TOP_SKILLS_PER_TITLE_SQL),
    (postings.title_market_profile, R.TITLE_PROFILES_SQL),
    (postings.salary_by_work_mode, R.PAY_BY_WORK_MODE_SQL),
    (postings.skills_by_week, R.WEEKLY_SKILL_MENTIONS_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", GOLD_CASES, ids=[c[0].__name__ for c in GOLD_CASES])
def test_gold_job_matches_sql(spark, data_dir, folder_name, job, sql):
    folder = os.path.join(data_dir, folder_name)
    assert_same(job(spark, folder), duck(folder), sql)

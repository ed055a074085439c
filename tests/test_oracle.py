"""Each job with reference SQL returns the same rows as that SQL in DuckDB."""

import pytest

from panelcast.plans import climate, conditions, exploration, models, panels, survey
from panelcast.sql import oracle_queries
from tests.compare import assert_same_rows, duckdb_result

MODULES = [climate, survey, conditions, panels, models, exploration]
SQL = oracle_queries()


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


# Jobs whose inputs are sparse at the smaller scales (state yields cover few
# years there) or that meet a truncated page only in the larger folder.
FULL_SCALE = [
    "entity_feature_panel", "entity_mean_p10", "exploration_panel", "feature_coverage", "jun_shortfall",
    "model_panel", "national_features_weighted", "page_completeness_check", "rollup_vs_published_yield",
    "survey_page_rejects", "survey_pages_parse", "training_span", "univariate_feature_rank",
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql(spark, data_dir, name, folder):
    path = f"{data_dir}/{folder}"
    got = job(name)(spark, path)
    assert_same_rows(got, duckdb_result(SQL[name], path))

"""Subscriber lookups against their plain-SQL statements (DuckDB)."""

from __future__ import annotations

import pytest

from salestrends.plans import sql_statement
from salestrends.plans import subscriptions as jobs
from tests.conftest import assert_same_rows, duck_for, tables_dir

JOBS = {
    "validate_emails": jobs.validate_emails_job,
    "classify_signups": jobs.classify_signups_job,
    "opted_in_subscribers": jobs.opted_in_subscribers_job,
    "genre_subscribers": jobs.genre_subscribers_job,
    "subscribed_genres": jobs.subscribed_genres_job,
    "subscriber_preferences": jobs.subscriber_preferences_job,
    "resolve_genre_choices": jobs.resolve_genre_choices_job,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_subscriber_job_matches_sql(spark, name, scale):
    folder = tables_dir(scale)
    assert_same_rows(JOBS[name](spark, folder), duck_for(folder), sql_statement(name))

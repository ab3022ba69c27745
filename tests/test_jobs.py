"""Every job with check SQL gives the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from helpers import assert_same


def test_added_reports_match_check_sql(spark, sf0001, odd):
    from starforge.jobs import reports

    for tables in (sf0001, odd):
        assert_same(reports.critical_hits_by_die(spark, tables), tables, reports.CRITICAL_HITS_BY_DIE_SQL,
                    ordered_by="critical_rate")
        assert_same(reports.player_current_profile(spark, tables), tables, reports.PLAYER_CURRENT_PROFILE_SQL)
        assert_same(reports.daily_roll_summary(spark, tables), tables, reports.DAILY_ROLL_SUMMARY_SQL,
                    ordered_by="DateID")
        assert_same(reports.dice_fairness(spark, tables), tables, reports.DICE_FAIRNESS_SQL, ordered_by="Dice")

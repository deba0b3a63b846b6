"""Tests that a job's result is unchanged when lost shuffle output is recomputed mid-job."""

import pytest

from offerlake.sources.offer_table import with_provenance
from tests.support import make_feed_rows, create_dataframe, collect_sorted_tuples


@pytest.mark.usefixtures("losing_shuffles")
def test_merge_preserves_ids_and_offers_after_shuffle_loss(spark, warehouse):
    def merge_and_collect(role_numbers: range, date_add: str) -> list[tuple]:
        rows = make_feed_rows(
            *[
                {"title": f"Role {number:02d}", "date_add": date_add}
                for number in role_numbers
            ]
        )
        feed_df = with_provenance(
            create_dataframe(spark, "offer_feed", rows).repartition(3),
            "feed",
            number="arrival_id",
        )
        return collect_sorted_tuples(
            warehouse.offers.merge(feed_df).offers, "title", "offer_id", "year_month"
        )

    rows_before = merge_and_collect(range(40), "2023-01-01")
    rows_after = merge_and_collect(range(20, 60), "2023-02-01")
    assert [month for _, _, month in rows_after] == ["2023-01"] * 20 + ["2023-02"] * 40
    assert [row[:2] for row in rows_after[:40]] == [row[:2] for row in rows_before]
    assert len({offer_id for _, offer_id, _ in rows_after}) == 60

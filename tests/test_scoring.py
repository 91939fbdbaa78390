"""Scored-request summaries agree with each other."""

from textwatch.plans import reviews
from textwatch.sources.tables import read_table


def test_chain_shares_add_up_from_hotel_shares(spark, small_dir):
    hotels = {r["hotel"]: r["chain"] or "independent" for r in read_table(spark, small_dir, "hotels").collect()}
    by_hotel = reviews.deceptive_share_by_hotel(spark, small_dir).collect()
    expected = {}
    for r in by_hotel:
        chain = "unknown" if r["hotel"] not in hotels else hotels[r["hotel"]]
        n, d = expected.get(chain, (0, 0))
        expected[chain] = (n + r["n_scored"], d + r["n_deceptive"])
    got = {r["chain"]: (r["n_scored"], r["n_deceptive"]) for r in reviews.deceptive_share_by_chain(spark, small_dir).collect()}
    assert got == expected

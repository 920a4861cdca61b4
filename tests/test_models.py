"""Tests for the models, evaluated on holdout data."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ipanchor.functions.names import contains_any
from ipanchor.models import queries
from ipanchor.models.addresses import score_datacenter_ips, score_fixed_ips
from ipanchor.models.blocklist import label_access_points, suggest_blocklist_words
from ipanchor.settings import BLOCKED_WORDS
from ipanchor.sources.tables import Sources
from ipanchor.stages.sightings import has_ssid_and_bssid
from tests.building import BASE_POSITION, make_df, destination_point, make_sighting


def area_under_curve(scores: pd.Series, is_positive: pd.Series) -> float:
    ranks = scores.rank()[is_positive]
    n = is_positive.sum()
    return (ranks.sum() - n * (n + 1) / 2) / (n * (~is_positive).sum())


def collect_scores(df) -> dict[str, float]:
    return dict(df.select("ip", "score").collect())


@pytest.mark.parametrize(
    ("tables", "least"), [("awkward_dir", 0.75), ("large_dir", 0.8)]
)
def test_fixed_ip_classifier_meets_auc_threshold(spark, request, tables, least):
    data_dir = request.getfixturevalue(tables)
    scores_pdf = queries.fixed_ip_classifier(spark, data_dir).toPandas()
    event_counts = pd.read_parquet(f"{data_dir}/sightings.parquet").ip.value_counts()
    assert (
        dict(zip(scores_pdf.ip, scores_pdf.events)) == event_counts.to_dict()
        and scores_pdf.ip.is_unique
    )
    assert scores_pdf.score.between(0, 1).all() and scores_pdf.predicted.equals(
        scores_pdf.score >= 0.5
    )

    holdout_pdf = scores_pdf.merge(
        pd.read_parquet(f"{data_dir}/ip_labels.parquet").query("holdout")
    )
    assert area_under_curve(holdout_pdf.score, holdout_pdf.is_fixed) >= least


def test_datacenter_ip_classifier_meets_auc_threshold(spark, awkward_dir):
    scores_pdf = queries.datacenter_ip_classifier(spark, awkward_dir).toPandas()
    assert scores_pdf.score.between(0, 1).all() and scores_pdf.ip.is_unique
    assert scores_pdf.holdout.equals(scores_pdf.ip.str.endswith(("0", "1", "2")))
    holdout_pdf = scores_pdf[scores_pdf.holdout]
    assert area_under_curve(holdout_pdf.score, holdout_pdf.listed) >= 0.85


def test_scores_are_independent_of_holdout_labels_and_row_order(spark, medium_dir):
    sources = Sources.in_folder(spark, medium_dir)
    sightings_df = sources["sightings"]
    labels_df = sources["ip_labels"]
    datacenters_df = sources["datacenters"]
    shuffled_df = sightings_df.repartition(5)

    flipped_df = labels_df.withColumn("is_fixed", F.expr("is_fixed != holdout"))
    assert collect_scores(score_fixed_ips(sightings_df, labels_df)) == collect_scores(
        score_fixed_ips(shuffled_df, flipped_df)
    )
    train_datacenters_df = datacenters_df.where("ip_string NOT RLIKE '[012]$'")
    assert collect_scores(
        score_datacenter_ips(sightings_df, datacenters_df)
    ) == collect_scores(score_datacenter_ips(shuffled_df, train_datacenters_df))


@pytest.mark.parametrize(
    "labels", [[], [("a", True, False), ("b", False, True), ("z", False, False)]]
)
def test_score_is_constant_when_training_data_lacks_a_class(spark, labels):
    sightings_df = make_df(
        spark,
        [make_sighting(ip="a"), make_sighting(ip="b"), {"ip": "c"}, {"ip": "c"}],
        "sightings",
    )
    scores = collect_scores(
        score_fixed_ips(sightings_df, make_df(spark, labels, "ip_labels"))
    )
    assert scores.keys() == set("abc") and len(set(scores.values())) == 1


@pytest.mark.parametrize("rows_of_b", [1, 5])
def test_two_training_examples_produce_valid_scores(spark, rows_of_b):
    sightings_df = make_df(
        spark,
        [{"ip": "a"}, *[{"ip": "b"}] * rows_of_b, make_sighting(ip="c")],
        "sightings",
    )
    labels_df = make_df(spark, [("a", False, False), ("b", True, False)], "ip_labels")
    scores = collect_scores(score_fixed_ips(sightings_df, labels_df))
    assert 0 <= scores["a"] <= scores["b"] <= 1 and 0 <= scores["c"] <= 1


def test_suggested_words_detect_mobile_access_points_in_holdout(spark, large_dir):
    sources = Sources.in_folder(spark, large_dir)
    sightings_df = sources["sightings"].where(has_ssid_and_bssid())
    access_points_df = label_access_points(
        sightings_df, sources["bssid_dictionary"]
    ).checkpoint()
    is_holdout = F.xxhash64("bssid") % 3 == 0

    suggestions_df = suggest_blocklist_words(
        access_points_df.where(~is_holdout), blocked_words=[]
    )
    is_blocked = contains_any(
        "ssid", [row.word for row in suggestions_df.collect()]
    ).alias("caught")
    holdout_pdf = (
        access_points_df.where(is_holdout)
        .select("travels", is_blocked)
        .dropna()
        .toPandas()
    )
    assert holdout_pdf.travels[holdout_pdf.caught].mean() >= 0.9
    assert holdout_pdf.caught[holdout_pdf.travels].mean() >= 0.6


def test_suggestions_exclude_blocked_words_and_false_positives(spark):
    def make_sightings(ssid, metres_apart):
        return [
            make_sighting(
                ssid=ssid,
                bssid=ssid,
                at=destination_point(BASE_POSITION, n * metres_apart),
            )
            for n in range(3)
        ]

    mobile_ssids = [
        "Roamer Plus 1",
        "Roamer Plus 2",
        "Roamer 3",
        "iPhone 1",
        "iPhone 2",
    ]
    mobile_ssids += ["Link 1", "Link 2", "Once"]
    rows = [row for ssid in mobile_ssids for row in make_sightings(ssid, 9000)]
    rows += [
        row
        for ssid in ["Linkside Hotel", "Cafe 1", "Cafe 2"]
        for row in make_sightings(ssid, 10)
    ]
    access_points_df = label_access_points(
        make_df(spark, rows, "sightings"), make_df(spark, [], "bssid_dictionary")
    )
    suggestions_df = suggest_blocklist_words(access_points_df).select(
        "word", "explains", "place"
    )
    assert suggestions_df.collect() == [("Roamer", 3, 1)]


def test_all_qualifying_words_are_suggested_regardless_of_length(spark):
    words = [f"Go{a}{b}" for a in "abcdefghij" for b in "klmnopqr"] + ["Long" * 10]
    rows = [
        (f"{word} {n}", True, 1) for word in [*words, "Wide" * 10] for n in range(2)
    ]
    rows += [(f"Hotel{'Wide' * 10}", False, 1), ("Long" * 9, False, 1)]
    access_points_df = make_df(
        spark, rows, "ssid string, travels boolean, events bigint"
    )
    suggestions_df = suggest_blocklist_words(access_points_df)
    assert sorted(suggestions_df.select("place", "word").collect()) == list(
        enumerate(sorted(words), 1)
    )


def test_match_counts_include_access_points_with_too_few_fixes(spark):
    fix_counts = {"Roamer 1": 3, "Roamer 2": 8, "Roamer 3": 2}
    rows = [
        make_sighting(
            ssid=ssid, bssid=ssid, at=destination_point(BASE_POSITION, 9000 * n)
        )
        for ssid, count in fix_counts.items()
        for n in range(count)
    ]
    rows.append(make_sighting(ssid="Roamer 4", at=(0.0, 0.0)))
    access_points_df = label_access_points(
        make_df(spark, rows, "sightings"), make_df(spark, [], "bssid_dictionary")
    )
    suggestions_df = suggest_blocklist_words(access_points_df)
    columns = ["word", "access_points", "judged", "travelling", "events", "precision"]
    assert suggestions_df.select(*columns).collect() == [("Roamer", 4, 2, 2, 14, 1.0)]


def test_suggestion_query_excludes_already_blocked_words(spark, awkward_dir):
    words = [
        row.word
        for row in queries.suggest_blocklist_words(spark, awkward_dir).collect()
    ]
    assert "IPHONE" in words
    assert not any(blocked in word for word in words for blocked in BLOCKED_WORDS)

"""Error-bound and round-trip tests for jobs that have no single exact expected output."""

import json
import math
import uuid
from bisect import bisect_left, bisect_right

import pytest

from docviews.catalog.schemas import DOCUMENT_SCHEMAS
from docviews.jobs import models, records, transfer, workload, workload_sql
from tests.support import plain_records
from tests.support.compare import assert_same_rows


@pytest.mark.parametrize("job", [records.apply_defaults])
def test_defaults_fill_missing_fields_and_new_ids_are_unique(job, result, dataset):
    assert_same_rows(
        result.drop_columns("new_id"), plain_records.records_with_defaults(dataset)
    )
    rows = result.to_pylist()
    assert all(
        (row["new_id"] is not None) == ("id" in row["defaulted"]) for row in rows
    )
    new_ids = [row["new_id"] for row in rows if row["new_id"]]
    assert sorted(new_ids) == sorted({str(uuid.UUID(new_id)) for new_id in new_ids})


@pytest.mark.parametrize("job", [transfer.bulk_actions])
def test_bulk_lines_round_trip_to_stored_documents(job, result, dataset):
    lines = {(row["index_name"], row["id"]): row for row in result.to_pylist()}
    stored = {
        (name, document["id"]): document
        for name in DOCUMENT_SCHEMAS
        for document in dataset.rows(f"stored_{name}")
    }
    assert lines.keys() == stored.keys() and len(lines) == result.num_rows
    for (name, id_), document in stored.items():
        if not math.isfinite(document.get("imdb_rating") or 0):
            document["imdb_rating"] = None
        action = lines[name, id_]["action_line"]
        body = lines[name, id_]["body_line"]
        assert action == json.dumps(
            {"index": {"_index": name, "_id": id_}},
            separators=(",", ":"),
            ensure_ascii=False,
        )
        assert list(json.loads(body).items()) == list(document.items())
        assert not {"\n", "\r"} & set(action + body)


@pytest.mark.parametrize("job", [workload.approx_rebuild_volume])
def test_rebuild_volume_is_within_five_percent(job, result, dataset):
    estimates = {row["month_start"]: row for row in result.to_pylist()}
    exact = {
        row["month_start"]: row
        for row in dataset.query(workload_sql.EXACT_REBUILD_VOLUME).to_pylist()
    }
    assert estimates.keys() == exact.keys()
    for month in exact:
        for column in ("n_in_month", "n_since"):
            assert estimates[month][column] == pytest.approx(
                exact[month][column], rel=0.05, abs=3
            )


@pytest.mark.parametrize("job", [workload.approx_arrival_lag])
def test_lag_quantiles_are_within_rank_tolerance(job, result, dataset):
    exact = dataset.query(workload_sql.SORTED_ARRIVAL_LAGS).to_pylist()
    lags_by_group = {(row["entity"], row["month_start"]): row["lags"] for row in exact}
    assert result.num_rows == len(lags_by_group)
    for row in result.to_pylist():
        lags = lags_by_group[row["entity"], row["month_start"]]
        assert (row["n_notices"], row["max_us"]) == (len(lags), lags[-1])
        rank_tolerance = 0.002 * len(lags) + 1
        for percentile in (50, 95, 99):
            lag = row[f"p{percentile}_us"]
            assert lag in lags
            assert (
                bisect_left(lags, lag) + 1 - rank_tolerance
                <= percentile / 100 * len(lags)
                <= bisect_right(lags, lag) + rank_tolerance
            )


@pytest.mark.parametrize("job", [workload.approx_hot_keys])
def test_reports_all_hot_keys_and_excludes_infrequent_keys(job, result, dataset):
    estimates = {
        (row["table_name"], row["column_name"], row["id"]): row["n_rows"]
        for row in result.to_pylist()
    }
    for row in dataset.query(workload_sql.EXACT_LINK_COUNTS).to_pylist():
        estimate = estimates.pop(
            (row["table_name"], row["column_name"], row["id"]), None
        )
        if estimate is None:
            assert row["n_rows"] < 0.002 * row["total"]
        else:
            assert row["n_rows"] >= 0.001 * row["total"]
            assert abs(estimate - row["n_rows"]) <= 0.001 * row["total"]
    assert not estimates


@pytest.mark.parametrize("job", [models.suggest_genres])
def test_every_held_out_or_unlabelled_film_gets_a_training_label(job, result, dataset):
    genres = {genre["id"] for genre in dataset.rows("genre")}
    labels = {film["id"]: set() for film in dataset.rows("film_work")}
    for link in dataset.rows("genre_film_work"):
        labels.get(link["film_work_id"], set()).update({link["genre_id"]} & genres)
    held_out = {id_: id_.endswith(("0", "1", "2")) for id_ in labels}
    expected = [
        (id_, held_out[id_]) for id_ in labels if held_out[id_] or not labels[id_]
    ]
    assert_same_rows(result.select(["id", "held_out"]), expected)
    training_labels = {
        genre for id_ in labels if not held_out[id_] for genre in labels[id_]
    }
    assert set(result["genre_id"].to_pylist()) <= training_labels


@pytest.mark.parametrize("job", [models.estimate_ratings])
def test_every_held_out_or_unrated_film_gets_an_estimate_in_range(job, result, dataset):
    expected = [
        (film["id"], held_out)
        for film in dataset.rows("film_work")
        if (held_out := film["id"].endswith(("0", "1", "2")))
        or film["rating"] is None
        or not 0 <= film["rating"] <= 10
    ]
    assert_same_rows(result.select(["id", "held_out"]), expected)
    assert all(0 <= estimate <= 10 for estimate in result["estimate"].to_pylist())

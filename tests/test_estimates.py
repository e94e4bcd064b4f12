"""Tests comparing sketch estimates with exact values and evaluating models on held-out port calls."""

import math
from collections import defaultdict
from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest

from quaymart.definitions import load_sql_definition
from quaymart.learning.delays import predict_call_delay
from quaymart.learning.hours import predict_operation_hours
from quaymart.learning.segments import SEGMENT_CENTRES, vessel_segments
from quaymart.learning.traffic import forecast_port_calls
from quaymart.learning.training import METRICS_TABLE, load_model
from quaymart.model.star import FACT, TABLES
from quaymart.storage.folders import Folder
from quaymart.storage.tables import read_table
from tests.builders import write_tables
from tests.comparing import collect_sorted_rows, run_sql

PORT_CALLS_QUERY = f"SELECT * FROM ({load_sql_definition('first_facts')}) JOIN dim_date ON date_key = arrival_date_key"

parametrize_datasets = pytest.mark.parametrize("tables", ["large_sample", "odd"])


@pytest.fixture(scope="module")
def large_sample(data_dir):
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="module")
def other_future(sample, tmp_path_factory):
    """Copy the sample, altering labels from 2023 onward and dropping calls from July 2023 onward."""
    tables = {
        table.name: pq.read_table(f"{sample}/{table.name}.parquet").to_pylist()
        for table in TABLES
    }
    arrival_dates = dict(
        run_sql(f"SELECT call_key, full_date FROM ({PORT_CALLS_QUERY})", sample)[1]
    )
    facts = [
        fact
        for fact in tables[FACT.name]
        if arrival_dates.get(fact["call_key"], date.min) < date(2023, 7, 1)
    ]
    for fact in facts:
        if arrival_dates.get(fact["call_key"], date.min).year >= 2023:
            fact["status"] = {"delayed": "non delayed", "non delayed": "delayed"}.get(
                fact["status"]
            )
            fact["operation_time"] = (
                fact["operation_time"] and 2 * fact["operation_time"]
            )
    return write_tables(
        tmp_path_factory.mktemp("future"), **{**tables, FACT.name: facts}
    )


@pytest.mark.parametrize("tables", ["sample", "large_sample"])
class TestHeldOutQuality:
    @pytest.fixture
    def location(self, request, tables):
        return request.getfixturevalue(tables)

    def test_delay_classifier_meets_auc_threshold(self, spark, location, tmp_path):
        rows = collect_sorted_rows(predict_call_delay(spark, location, str(tmp_path)))
        holdout_query = f"""SELECT call_key, status = 'delayed' FROM ({PORT_CALLS_QUERY})
            WHERE cal_year >= 2023 AND status IN ('delayed', 'non delayed') ORDER BY 1"""
        assert [row[:2] for row in rows] == run_sql(holdout_query, location)[1]
        delayed_probs, on_time_probs = (
            [prob for _, label, prob in rows if label is target]
            for target in (True, False)
        )
        auc = (np.sign(np.subtract.outer(delayed_probs, on_time_probs)).mean() + 1) / 2
        metrics = dict(
            collect_sorted_rows(
                read_table(Folder(spark, tmp_path).table(METRICS_TABLE))
            )
        )
        assert auc >= 0.68 and metrics["area_under_roc"] == pytest.approx(
            auc, abs=0.005
        )

    def test_predicted_hours_beat_median_baseline(self, spark, location, tmp_path):
        rows = collect_sorted_rows(
            predict_operation_hours(spark, location, str(tmp_path))
        )
        sql_fragment = (
            f"FROM ({PORT_CALLS_QUERY}) WHERE operation_time > 0 AND cal_year"
        )
        holdout_rows = run_sql(
            f"SELECT call_key, operation_time {sql_fragment} >= 2023 ORDER BY 1",
            location,
        )[1]
        assert [row[:2] for row in rows] == holdout_rows
        [(train_median,)] = run_sql(
            f"SELECT median(operation_time::DOUBLE) {sql_fragment} < 2023", location
        )[1]
        actual, predicted = np.array([row[1:] for row in rows], float).T
        assert np.median(abs(predicted - actual)) <= 0.6 * np.median(
            abs(train_median - actual)
        )
        assert load_model(Folder(spark, tmp_path)).stages

    def test_forecast_beats_seasonal_naive_baseline(self, spark, location):
        statement = f"""SELECT port_name, cal_year, cal_month, count(*)
            FROM ({PORT_CALLS_QUERY}) JOIN dim_port USING (port_key) GROUP BY ALL"""
        counts = defaultdict(
            int, {row[:3]: row[3] for row in run_sql(statement, location)[1]}
        )
        known_ports = {port for port, *month in counts if month < [2023, 7]}
        rows = collect_sorted_rows(forecast_port_calls(spark, location))
        assert [row[:3] for row in rows] == sorted(
            (port, date(2023, month, 1), counts[port, 2023, month])
            for port in known_ports
            for month in range(7, 13)
        )
        total_abs_error = sum(abs(forecast - actual) for *_, actual, forecast in rows)
        assert total_abs_error <= 0.9 * sum(
            abs(counts[port, 2022, start.month] - actual)
            for port, start, actual, _ in rows
        )

    def test_segments_have_low_within_cluster_variance(self, spark, location, tmp_path):
        rows = np.array(
            [
                row[1:]
                for row in collect_sorted_rows(
                    vessel_segments(spark, location, str(tmp_path))
                )
            ]
        )
        features = (rows[:, :3] - rows[:, :3].mean(axis=0)) / rows[:, :3].std(axis=0)
        segment_ids = rows[:, 3]
        assert set(segment_ids) == {0, 1, 2, 3}
        inertia = sum(
            features[segment_ids == i].var(axis=0).sum() * (segment_ids == i).sum()
            for i in range(4)
        )
        assert inertia <= 0.65 * (features**2).sum()
        assert read_table(Folder(spark, tmp_path).table(SEGMENT_CENTRES)).count() == 4


@pytest.mark.parametrize(
    "model, keys",
    [(predict_call_delay, 1), (predict_operation_hours, 1), (forecast_port_calls, 2)],
)
def test_model_has_no_future_data_leakage(spark, sample, other_future, model, keys):
    original, altered = (
        {row[:keys]: row[-1] for row in collect_sorted_rows(model(spark, path))}
        for path in (sample, other_future)
    )
    assert altered and altered == pytest.approx({key: original[key] for key in altered})


def test_forecast_uses_earliest_training_months(spark, sample, tmp_path):
    tables = {
        table.name: pq.read_table(f"{sample}/{table.name}.parquet").to_pylist()
        for table in TABLES
    }
    early_keys = {
        key
        for (key,) in run_sql(
            f"SELECT call_key FROM ({PORT_CALLS_QUERY}) WHERE full_date < '2021-07-01'",
            sample,
        )[1]
    }
    tables[FACT.name] = [
        fact for fact in tables[FACT.name] if fact["call_key"] not in early_keys
    ]
    assert collect_sorted_rows(
        forecast_port_calls(spark, write_tables(tmp_path, **tables))
    ) != collect_sorted_rows(forecast_port_calls(spark, sample))


@pytest.mark.parametrize("tables", ["odd", "empty"])
@pytest.mark.parametrize(
    "model",
    [predict_call_delay, predict_operation_hours, forecast_port_calls, vessel_segments],
)
def test_models_handle_edge_case_and_empty_tables(spark, request, tables, model):
    predictions = [
        row[-1] for row in model(spark, request.getfixturevalue(tables)).collect()
    ]
    assert all(0 <= prediction < math.inf for prediction in predictions) and bool(
        predictions
    ) == (tables == "odd")

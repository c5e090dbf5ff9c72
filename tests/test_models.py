"""Tests for model accuracy on held-out data and for data leakage."""

import json
import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from claimloom.models import anomalies, forecast, medicine_cost, rejections, segments
from claimloom.models.registry import load_model
from claimloom.models.returns import patient_return_model, build_patient_features
from claimloom.models.suggestions import missing_diagnosis_suggestion
from claimloom.plans.warehouse import Warehouse
from claimloom.sources.schemas import SCHEMAS
from claimloom.sources.store import Store
from claimloom.specification import load_specification
from tests.builders import (
    utc_timestamp,
    day,
    make_df,
    make_invoice_line,
    read_rows,
    collect_sorted,
    success,
    visit,
    write_sources,
)
from tests.comparison import run_sql


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    u_statistic = scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2
    return u_statistic / (positives * (len(labels) - positives))


def quality(spark, store_dir, model_name):
    return Store(spark, store_dir)[f"{model_name}_quality"].read().first()


def test_rejection_model_meets_auc_threshold_on_held_out_lines(
    spark, rough_dir, rough_store
):
    scored_pdf = rejections.invoice_rejection_model(
        spark, rough_dir, rough_store
    ).toPandas()
    auc = area_under_roc(scored_pdf.rejected, scored_pdf.risk)
    assert scored_pdf.risk.between(0, 1).all() and auc >= 0.65
    metrics = quality(spark, rough_store, rejections.MODEL)
    assert metrics.area_under_roc == pytest.approx(auc, abs=0.01)

    warehouse = Warehouse.open(spark, rough_dir, rough_store)
    dtypes = warehouse.latest_claims().dtypes
    all_null_df = spark.range(1).selectExpr(
        *(f"CAST(NULL AS {data_type}) AS {name}" for name, data_type in dtypes)
    )
    model = load_model(warehouse.store, rejections.MODEL)
    assert 0 < rejections.with_rejection_risk(model, all_null_df).first().risk < 1


def test_held_out_labels_do_not_leak_into_rejection_risk(spark, tmp_path):
    def predict_risks(held_out_status):
        lines = [
            make_invoice_line(n, payor="strict", final_status="REJECTED")
            for n in range(10)
        ]
        lines += [
            make_invoice_line(n, payor="easy", final_status="PAID")
            for n in range(10, 20)
        ]
        for n, payer in enumerate(["easy", "unseen", "strict"], start=20):
            lines.append(
                make_invoice_line(n, on=200, payor=payer, final_status=held_out_status)
            )
        source_dir = write_sources(tmp_path / held_out_status, invoice_line=lines)
        return [
            row[2]
            for row in collect_sorted(
                rejections.invoice_rejection_model(spark, source_dir)
            )
        ]

    easy_risk, unseen_risk, strict_risk = predict_risks("PAID")
    assert easy_risk < unseen_risk < strict_risk
    assert predict_risks("REJECTED") == pytest.approx(
        [easy_risk, unseen_risk, strict_risk]
    )


def test_models_handle_single_consultation_and_empty_holdout(spark, tmp_path):
    source_dir = write_sources(
        tmp_path,
        consultation=[visit(1)],
        discharge=[success(1, rx_fee_rx_excess=5, icdx="Q11")],
        invoice_line=[make_invoice_line(1, final_status="PAID")],
    )
    assert rejections.invoice_rejection_model(spark, source_dir).count() == 0
    assert medicine_cost.medicine_cost_model(spark, source_dir).count() == 0
    assert collect_sorted(patient_return_model(spark, source_dir), "return_chance") == [
        (0.0,)
    ]
    assert collect_sorted(segments.patient_segments(spark, source_dir), "segment") == [
        (0,)
    ]


def test_held_out_fees_do_not_leak_into_expected_price(spark, tmp_path):
    def predict_price(held_out_fee):
        train_rows = [
            success(n, rx_fee_rx_excess=10 + n, icdx=f"Q1{n % 2}") for n in range(8)
        ]
        held_out_row = success(9, on=200, rx_fee_rx_excess=held_out_fee, icdx="Q11")
        source_dir = write_sources(
            tmp_path / str(held_out_fee), discharge=[*train_rows, held_out_row]
        )
        return (
            medicine_cost.medicine_cost_model(spark, source_dir).first().expected_price
        )

    assert predict_price(1) == pytest.approx(predict_price(90_000))


def test_held_out_codes_do_not_leak_into_suggestions(spark, tmp_path):
    visit_days = {n: 1 if n < 2 else 200 for n in range(12)}
    source_dir = write_sources(
        tmp_path,
        consultation=[visit(n, visit_day) for n, visit_day in visit_days.items()],
        discharge=[
            success(n, visit_day, icdx="Q11" if visit_day == 1 else "X40")
            for n, visit_day in visit_days.items()
        ],
    )
    suggestions_df = missing_diagnosis_suggestion(spark, source_dir)
    assert collect_sorted(suggestions_df, "suggested_icdx") == [("Q11",)] * 10


def test_expected_price_beats_median_baseline(spark, rough_dir, rough_store):
    scored_pdf = medicine_cost.medicine_cost_model(
        spark, rough_dir, rough_store
    ).toPandas()
    log_error = np.abs(
        np.log(scored_pdf.rx_approved_price.astype(float) / scored_pdf.expected_price)
    ).mean()
    metrics = quality(spark, rough_store, medicine_cost.MODEL_NAME)
    assert metrics.log_error == pytest.approx(log_error)
    assert log_error <= 0.8 * metrics.log_error_of_median


def test_return_model_meets_auc_threshold(spark, rough_dir):
    scored_pdf = patient_return_model(spark, rough_dir).toPandas()
    assert (
        scored_pdf.patient_profile_id.is_unique
        and scored_pdf.return_chance.between(0, 1).all()
    )
    assert area_under_roc(scored_pdf.returned, scored_pdf.return_chance) >= 0.77


def test_return_features_ignore_visits_from_cutoff_onward(spark):
    visit_days = {1: [3, 9, 10], 2: [3, 9, 99], 3: [3, 9, 100], 4: [10]}
    visits = [
        (patient_id, day(n))
        for patient_id in visit_days
        for n in visit_days[patient_id]
    ]
    visits_df = make_df(spark, "patient_profile_id int, local_day date", visits)
    features_df = build_patient_features(visits_df, day(10), 90)
    assert [row[:4] for row in collect_sorted(features_df)] == [
        (1, 2, 1, 1),
        (2, 2, 1, 1),
        (3, 2, 1, 0),
    ]
    assert len({row[4:] for row in collect_sorted(features_df)}) == 1


def test_suggestions_beat_most_frequent_code_baseline(spark, rough_dir, rough_store):
    suggestions_pdf = missing_diagnosis_suggestion(
        spark, rough_dir, rough_store
    ).toPandas()
    assert (
        suggestions_pdf.consultation_id.is_unique
        and suggestions_pdf.suggested_icdx.notna().all()
    )
    labeled_pdf = suggestions_pdf.merge(
        run_sql(load_specification("consultation_diagnoses"), rough_dir).to_pandas()
    )
    assert labeled_pdf.consultation_id.nunique() == suggestions_pdf.coded.sum()
    assert (
        labeled_pdf.icdx == labeled_pdf.suggested_icdx
    ).sum() >= 1.5 * labeled_pdf.icdx.value_counts().max()


def test_segments_have_low_within_cluster_variance(spark, rough_dir, rough_store):
    patients_pdf = segments.patient_segments(spark, rough_dir, rough_store).toPandas()
    features = np.log1p(
        patients_pdf.iloc[:, 1:5].astype(float).clip(lower=0).to_numpy()
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert sorted(patients_pdf.segment.unique()) == [0, 1, 2, 3, 4]
    centroids = np.array(
        [features[patients_pdf.segment == n].mean(axis=0) for n in range(5)]
    )
    nearest_centroid = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_centroid == patients_pdf.segment).mean() >= 0.95
    assert ((features - centroids[patients_pdf.segment]) ** 2).sum() <= 0.35 * (
        features**2
    ).sum()


def test_segmentation_handles_fewer_distinct_patients_than_clusters(spark):
    schema = "consultations int, doctors int, prescribed int, claim_amount int"
    patients_df = make_df(spark, schema, [(1, 1, 0, -5), (1, 1, 0, 0), (9, 1, 4, 700)])
    segmented_df = segments.train(patients_df, 5).transform(patients_df)
    (_, first), (_, second), (_, third) = collect_sorted(
        segmented_df, "claim_amount", "segment"
    )
    assert first == second != third


def test_forecast_beats_recent_mean_baseline(spark, large_dir, tmp_path):
    forecast_pdf = forecast.consultation_volume_forecast(
        spark, large_dir, tmp_path
    ).toPandas()
    assert (forecast_pdf.groupby("department_id").size() == 28).all() and (
        forecast_pdf.forecast >= 0
    ).all()
    metrics = quality(spark, tmp_path, "volume_forecast")
    assert metrics.squared_error == pytest.approx(
        ((forecast_pdf.forecast - forecast_pdf.actual) ** 2).sum()
    )
    assert metrics.squared_error <= 0.7 * metrics.squared_error_of_recent_mean


def test_forecast_reproduces_weekly_seasonality_and_ignores_future_data(spark):
    weekly_pattern = [50, 40, 30, 20, 10, 0, 5]
    past_rows = [
        (1, day(n), weekly_pattern[n % 7]) for n in range(70) if weekly_pattern[n % 7]
    ]
    future_rows = [(1, day(70), 9999), (2, day(71), 9999)]
    daily_df = make_df(
        spark, "department_id int, local_day date, actual int", past_rows + future_rows
    )
    predictions = collect_sorted(
        forecast.forecast(daily_df, day(70), 7), "local_day", "forecast"
    )
    assert [value for _, value in predictions] == pytest.approx(weekly_pattern)


def test_injected_outliers_get_highest_anomaly_scores(spark):
    rng = random.Random(1)

    def make_claim(consultation_id, hour=3, delay=2, amount=None):
        typical_amount = rng.randint(100, 200) * (20 if consultation_id % 2 else 1)
        return (
            consultation_id,
            utc_timestamp(1, hour),
            consultation_id % 4,
            "General",
            "ACME",
            day(1 + delay),
            amount or typical_amount,
        )

    outliers = [
        make_claim(0, amount=90_000),
        make_claim(2, hour=20),
        make_claim(4, delay=300),
        make_claim(6, amount=1),
    ]
    claims_df = make_df(
        spark,
        "consultation_id int, created_at timestamp, doctor_id int, doctor_dpt_name string, "
        "insurer string, invoice_date date, claim_amount_new int",
        outliers + [make_claim(consultation_id) for consultation_id in range(8, 600)],
    )
    codes = [(n, "X99" if n == 8 else f"Q1{n % 2}") for n in range(600)]
    diagnoses_df = make_df(spark, "consultation_id int, icdx string", codes)
    scores_df = anomalies.score_anomalies(claims_df, diagnoses_df)
    anomaly_reasons = dict(
        collect_sorted(
            scores_df.where("anomaly_score > 5"), "consultation_id", "main_reason"
        )
    )
    assert anomaly_reasons.pop(0) in ("amount", "doctor")
    assert anomaly_reasons == {2: "hour", 4: "delay", 8: "diagnosis"}


def test_100x_fees_injected_into_dataset_rank_as_top_anomalies(
    spark, small_dir, tmp_path
):
    claims_pdf = run_sql(
        load_specification("consultation_claims"), small_dir
    ).to_pandas()
    successful_pdf = claims_pdf[
        claims_pdf.status_discharge.str.contains("success", case=False, na=False)
    ]
    amounts = (
        successful_pdf.set_index("consultation_id")
        .claim_amount_new.astype(float)
        .sort_index()
    )
    injected_ids = set(
        amounts[amounts.between(*amounts.quantile([0.4, 0.8]))].index[::100]
    )
    tables = {name: read_rows(small_dir, name) for name in SCHEMAS}
    for claim in successful_pdf[
        successful_pdf.consultation_id.isin(injected_ids)
    ].itertuples():
        next_day = claim.invoice_date + timedelta(1)
        inflated_fee = 100 * claim.claim_amount_new
        rebilled_line = make_invoice_line(
            claim.consultation_id, invoice_date=next_day, approve_obat=inflated_fee
        )
        tables["invoice_line"].append(rebilled_line)
    scored_pdf = anomalies.claim_anomaly_scores(
        spark, write_sources(tmp_path, **tables)
    ).toPandas()
    assert (
        scored_pdf.consultation_id.is_unique
        and np.isfinite(scored_pdf.anomaly_score).all()
    )
    assert (
        set(scored_pdf.consultation_id) - injected_ids
        == set(amounts.index) - injected_ids
    )

    # The dataset already contains some 100x fees, which should also rank at the top.
    injected_ids &= set(scored_pdf.consultation_id)
    is_inflated = scored_pdf.claim_amount_new.astype(float) > 20 * amounts.median()
    top_pdf = scored_pdf.nlargest(2 * is_inflated.sum(), "anomaly_score")
    assert len(injected_ids) > 15 and injected_ids <= set(top_pdf.consultation_id)
    assert (
        top_pdf.main_reason[: len(injected_ids)].isin(["amount", "doctor"]).mean()
        >= 0.9
    )

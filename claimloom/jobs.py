"""Registry of the jobs that can be run from the command line."""

from claimloom.billing import benefits, mistakes, orphans, overbilling, receivables
from claimloom.models import (
    anomalies,
    forecast,
    linkage,
    medicine_cost,
    rejections,
    returns,
    segments,
    suggestions,
)
from claimloom.networks import collusion, households
from claimloom.plans import changes, incremental, publication, refresh, steps
from claimloom.privacy import erasure, extract
from claimloom.quality import codes, dates, ids, names
from claimloom.reports import activity, deliveries, diagnoses, insurers
from claimloom.screening import cards, flagged, patterns
from claimloom.streaming import claims, consultations, feeds

# Each job takes a SparkSession and directory paths, and returns a DataFrame.
BATCH_JOBS = (
    refresh.refresh,
    refresh.refresh_with_restart,
    refresh.discharge_and_invoice,
    refresh.consult_and_order,
    refresh.consultation_claims,
    refresh.fraud_flagging,
    refresh.master_table,
    refresh.clean_diagnosis_codes,
    incremental.merge_since,
    publication.publish_dashboards,
    publication.superseded_folders,
    changes.consultation_trace,
    changes.latest_master_changes,
    changes.master_refresh_changes,
    steps.consultation_current,
    steps.consultation_payloads,
    steps.member_dimension,
    steps.consultation_enriched,
    steps.patient_history,
    steps.rebased_claims,
    steps.funnel_flags,
    steps.latest_claim,
    steps.claim_valuation,
    steps.insurer_name_resolution,
    steps.repeat_diagnosis_bursts,
    steps.repeat_prescription_bursts,
    steps.same_day_consultations,
    steps.merged_flags,
    ids.source_validation,
    ids.legacy_id_audit,
    names.unmapped_insurer_names,
    names.duplicate_patient_profiles,
    codes.diagnosis_feed_mismatch,
    codes.code_repair_candidates,
    dates.mistyped_claim_dates,
    flagged.flag_rates_by_insurer,
    flagged.patient_watchlist,
    flagged.doctor_flag_outliers,
    flagged.audit_sample,
    patterns.sliding_week_bursts,
    patterns.doctor_shopping,
    patterns.medicine_fee_outliers,
    patterns.doctor_concurrency,
    cards.shared_member_cards,
    cards.approx_heavy_cards,
    receivables.reconciliation_status,
    receivables.unbilled_ageing,
    receivables.billing_lag_triangle,
    receivables.approx_claim_percentiles,
    orphans.orphan_claims,
    orphans.orphan_invoice_recovery,
    overbilling.duplicate_billing,
    overbilling.undelivered_medicine_billed,
    overbilling.billed_while_not_completed,
    mistakes.reused_billing_numbers,
    mistakes.unmatched_credit_notes,
    mistakes.misdirected_claims,
    benefits.member_running_spend,
    activity.consultation_status_history,
    activity.consultation_funnel,
    activity.corporate_utilisation,
    activity.cohort_retention,
    activity.rolling_active_patients,
    activity.approx_distinct_patients,
    insurers.claims_rollup,
    insurers.insurer_scorecard,
    deliveries.insurer_portal_export,
    erasure.deleted_patient_erasure,
    extract.deidentified_claims_extract,
    diagnoses.top_diagnoses_by_insurer,
    diagnoses.diagnosis_association_rules,
    diagnoses.diagnosis_weekly_spikes,
    diagnoses.care_episodes,
    households.patient_link_clusters,
    households.flagged_patient_distance,
    collusion.risk_propagation,
    collusion.doctor_patient_core,
    rejections.invoice_rejection_model,
    medicine_cost.medicine_cost_model,
    returns.patient_return_model,
    suggestions.missing_diagnosis_suggestion,
    segments.patient_segments,
    forecast.consultation_volume_forecast,
    anomalies.claim_anomaly_scores,
    linkage.patient_record_linkage,
)

# Each job takes a ``Streams`` and returns the table that it maintains.
STREAMING_JOBS = (
    feeds.load_invoice_sheets,
    feeds.total_invoices,
    feeds.count_cleaned_codes,
    consultations.keep_current_consultations,
    consultations.count_payer_volume,
    consultations.alert_on_same_day,
    consultations.alert_on_bursts,
    claims.reconcile_claims,
    claims.keep_flags_current,
)

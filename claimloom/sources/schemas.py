"""Schemas of the source tables.

Apart from the ids of the lookup tables, any column can be null, any row can be duplicated and any
foreign key can be orphaned.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ID_TYPE = LongType()
TEXT_TYPE = StringType()
DATE_TYPE = DateType()
TIMESTAMP_TYPE = TimestampType()
FEE_TYPE = DecimalType(18, 2)


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


SCHEMAS = {
    # One row per ingested version of a consultation.
    "consultation": _build_schema(
        id=ID_TYPE,
        old_consult_id=ID_TYPE,
        ingest_date=DATE_TYPE,
        created_at=TIMESTAMP_TYPE,
        updated_at=TIMESTAMP_TYPE,
        doctor_id=ID_TYPE,
        department_id=ID_TYPE,
        patient_profile_id=ID_TYPE,
        patient_user_id=ID_TYPE,
        insurance_data=TEXT_TYPE,
        patient_profile_data=TEXT_TYPE,
        consultation_status=TEXT_TYPE,
    ),
    # One row per insurer decision on a claim, with the requested and approved fees.
    "discharge": _build_schema(
        consultation_id=ID_TYPE,
        old_consultation_id=ID_TYPE,
        rx_fee_ops_admin=FEE_TYPE,
        rx_fee_rx_excess=FEE_TYPE,
        consult_fee_ops=FEE_TYPE,
        consult_fee_consult_excess=FEE_TYPE,
        coshare=FEE_TYPE,
        status_discharge=TEXT_TYPE,
        consultation_date=DATE_TYPE,
        icdx=TEXT_TYPE,
        corporate_name=TEXT_TYPE,
        payor_name=TEXT_TYPE,
    ),
    # One row per billed claim, with the consultation (approve_konsul) and medicine fees.
    "invoice_line": _build_schema(
        consult_id=ID_TYPE,
        old_consult_id=ID_TYPE,
        invoice_date=DATE_TYPE,
        claim_id=TEXT_TYPE,
        payor=TEXT_TYPE,
        corporate=TEXT_TYPE,
        order_id=TEXT_TYPE,
        order_id_2=TEXT_TYPE,
        approve_konsul=FEE_TYPE,
        approve_obat=FEE_TYPE,
        invoice=TEXT_TYPE,
        final_status=TEXT_TYPE,
        icdx=TEXT_TYPE,
    ),
    "consult_order_map": _build_schema(
        consultation_id=ID_TYPE, old_consult_id=ID_TYPE, order_id=ID_TYPE
    ),
    "medicine_order": _build_schema(id=ID_TYPE, order_status=TEXT_TYPE),
    "prescription": _build_schema(id=ID_TYPE, consult_id=ID_TYPE),
    "patient_profile": _build_schema(id=ID_TYPE, code=TEXT_TYPE, name=TEXT_TYPE),
    "insured_member": _build_schema(
        member_code=TEXT_TYPE, assigned_plan_id=ID_TYPE, payor_code=TEXT_TYPE
    ),
    "assigned_plan": _build_schema(id=ID_TYPE, payor_id=ID_TYPE, corporate_id=ID_TYPE),
    # Departments, payers and employers, distinguished by the kind column.
    "org_unit": _build_schema(id=ID_TYPE, kind=TEXT_TYPE, name=TEXT_TYPE),
    # Two manually maintained sheets: 'payor_code' lists insurer codes, 'old_name' former names.
    "insurer_alias": _build_schema(
        alias_text=TEXT_TYPE, insurance_name=TEXT_TYPE, sheet=TEXT_TYPE
    ),
    # Manually maintained corrections for mistyped diagnosis tokens.
    "code_repair": _build_schema(raw_token=TEXT_TYPE, repaired=TEXT_TYPE),
}

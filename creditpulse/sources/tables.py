"""Declared schemas and readers for the credit tables.

Reading with a declared schema keeps job plans stable when a file's inferred
types drift (for example a column that is all-null in one extract) and lets
Parquet skip schema merging. Names keep the upper-case source spelling.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_APPLICATION_COLUMNS = """
SK_ID_CURR BIGINT, {target}NAME_CONTRACT_TYPE STRING, CODE_GENDER STRING, FLAG_OWN_CAR STRING,
FLAG_OWN_REALTY STRING, CNT_CHILDREN BIGINT, AMT_INCOME_TOTAL DOUBLE, AMT_CREDIT DOUBLE,
AMT_ANNUITY DOUBLE, AMT_GOODS_PRICE DOUBLE, NAME_TYPE_SUITE STRING, NAME_INCOME_TYPE STRING,
NAME_EDUCATION_TYPE STRING, NAME_FAMILY_STATUS STRING, NAME_HOUSING_TYPE STRING,
REGION_POPULATION_RELATIVE DOUBLE, DAYS_BIRTH BIGINT, DAYS_EMPLOYED BIGINT,
DAYS_REGISTRATION DOUBLE, DAYS_ID_PUBLISH BIGINT, OWN_CAR_AGE DOUBLE, FLAG_MOBIL BIGINT,
FLAG_EMP_PHONE BIGINT, FLAG_WORK_PHONE BIGINT, FLAG_CONT_MOBILE BIGINT, FLAG_PHONE BIGINT,
FLAG_EMAIL BIGINT, OCCUPATION_TYPE STRING, CNT_FAM_MEMBERS DOUBLE, REGION_RATING_CLIENT BIGINT,
REGION_RATING_CLIENT_W_CITY BIGINT, WEEKDAY_APPR_PROCESS_START STRING,
HOUR_APPR_PROCESS_START BIGINT, REG_REGION_NOT_LIVE_REGION BIGINT,
REG_REGION_NOT_WORK_REGION BIGINT, LIVE_REGION_NOT_WORK_REGION BIGINT,
REG_CITY_NOT_LIVE_CITY BIGINT, REG_CITY_NOT_WORK_CITY BIGINT, LIVE_CITY_NOT_WORK_CITY BIGINT,
ORGANIZATION_TYPE STRING, EXT_SOURCE_1 DOUBLE, EXT_SOURCE_2 DOUBLE, EXT_SOURCE_3 DOUBLE,
APARTMENTS_AVG DOUBLE, BASEMENTAREA_AVG DOUBLE, YEARS_BEGINEXPLUATATION_AVG DOUBLE,
YEARS_BUILD_AVG DOUBLE, LIVINGAREA_AVG DOUBLE, TOTALAREA_MODE DOUBLE, HOUSETYPE_MODE STRING,
WALLSMATERIAL_MODE STRING, EMERGENCYSTATE_MODE STRING, OBS_30_CNT_SOCIAL_CIRCLE DOUBLE,
DEF_30_CNT_SOCIAL_CIRCLE DOUBLE, OBS_60_CNT_SOCIAL_CIRCLE DOUBLE, DEF_60_CNT_SOCIAL_CIRCLE DOUBLE,
DAYS_LAST_PHONE_CHANGE DOUBLE, FLAG_DOCUMENT_2 BIGINT, FLAG_DOCUMENT_3 BIGINT,
FLAG_DOCUMENT_4 BIGINT, FLAG_DOCUMENT_5 BIGINT, FLAG_DOCUMENT_6 BIGINT, FLAG_DOCUMENT_7 BIGINT,
FLAG_DOCUMENT_8 BIGINT, AMT_REQ_CREDIT_BUREAU_HOUR DOUBLE, AMT_REQ_CREDIT_BUREAU_DAY DOUBLE,
AMT_REQ_CREDIT_BUREAU_WEEK DOUBLE, AMT_REQ_CREDIT_BUREAU_MON DOUBLE,
AMT_REQ_CREDIT_BUREAU_QRT DOUBLE, AMT_REQ_CREDIT_BUREAU_YEAR DOUBLE
"""

# Declared schemas of the source tables, as Spark DDL.
SCHEMAS: dict[str, str] = {
    "application_train": _APPLICATION_COLUMNS.format(target="TARGET INT, "),
    "application_test": _APPLICATION_COLUMNS.format(target=""),
    "bureau": """
        SK_ID_CURR BIGINT, SK_ID_BUREAU BIGINT, CREDIT_ACTIVE STRING, CREDIT_CURRENCY STRING,
        DAYS_CREDIT BIGINT, CREDIT_DAY_OVERDUE BIGINT, DAYS_CREDIT_ENDDATE DOUBLE,
        DAYS_ENDDATE_FACT DOUBLE, AMT_CREDIT_MAX_OVERDUE DOUBLE, CNT_CREDIT_PROLONG BIGINT,
        AMT_CREDIT_SUM DOUBLE, AMT_CREDIT_SUM_DEBT DOUBLE, AMT_CREDIT_SUM_LIMIT DOUBLE,
        AMT_CREDIT_SUM_OVERDUE DOUBLE, CREDIT_TYPE STRING, DAYS_CREDIT_UPDATE BIGINT,
        AMT_ANNUITY DOUBLE""",
    "bureau_balance": "SK_ID_BUREAU BIGINT, MONTHS_BALANCE BIGINT, STATUS STRING",
    "previous_application": """
        SK_ID_PREV BIGINT, SK_ID_CURR BIGINT, NAME_CONTRACT_TYPE STRING, AMT_ANNUITY DOUBLE,
        AMT_APPLICATION DOUBLE, AMT_CREDIT DOUBLE, AMT_DOWN_PAYMENT DOUBLE,
        AMT_GOODS_PRICE DOUBLE, WEEKDAY_APPR_PROCESS_START STRING,
        HOUR_APPR_PROCESS_START BIGINT, FLAG_LAST_APPL_PER_CONTRACT STRING,
        NFLAG_LAST_APPL_IN_DAY BIGINT, RATE_DOWN_PAYMENT DOUBLE, RATE_INTEREST_PRIMARY DOUBLE,
        RATE_INTEREST_PRIVILEGED DOUBLE, NAME_CASH_LOAN_PURPOSE STRING,
        NAME_CONTRACT_STATUS STRING, DAYS_DECISION BIGINT, NAME_PAYMENT_TYPE STRING,
        CODE_REJECT_REASON STRING, NAME_TYPE_SUITE STRING, NAME_CLIENT_TYPE STRING,
        NAME_GOODS_CATEGORY STRING, NAME_PORTFOLIO STRING, NAME_PRODUCT_TYPE STRING,
        CHANNEL_TYPE STRING, SELLERPLACE_AREA BIGINT, NAME_SELLER_INDUSTRY STRING,
        CNT_PAYMENT DOUBLE, NAME_YIELD_GROUP STRING, PRODUCT_COMBINATION STRING,
        DAYS_FIRST_DRAWING DOUBLE, DAYS_FIRST_DUE DOUBLE, DAYS_LAST_DUE_1ST_VERSION DOUBLE,
        DAYS_LAST_DUE DOUBLE, DAYS_TERMINATION DOUBLE, NFLAG_INSURED_ON_APPROVAL DOUBLE""",
    "pos_cash_balance": """
        SK_ID_PREV BIGINT, SK_ID_CURR BIGINT, MONTHS_BALANCE BIGINT, CNT_INSTALMENT DOUBLE,
        CNT_INSTALMENT_FUTURE DOUBLE, NAME_CONTRACT_STATUS STRING, SK_DPD BIGINT,
        SK_DPD_DEF BIGINT""",
    "installments_payments": """
        SK_ID_PREV BIGINT, SK_ID_CURR BIGINT, NUM_INSTALMENT_VERSION DOUBLE,
        NUM_INSTALMENT_NUMBER BIGINT, DAYS_INSTALMENT DOUBLE, DAYS_ENTRY_PAYMENT DOUBLE,
        AMT_INSTALMENT DOUBLE, AMT_PAYMENT DOUBLE""",
    "credit_card_balance": """
        SK_ID_PREV BIGINT, SK_ID_CURR BIGINT, MONTHS_BALANCE BIGINT, AMT_BALANCE DOUBLE,
        AMT_CREDIT_LIMIT_ACTUAL BIGINT, AMT_DRAWINGS_ATM_CURRENT DOUBLE,
        AMT_DRAWINGS_CURRENT DOUBLE, AMT_DRAWINGS_OTHER_CURRENT DOUBLE,
        AMT_DRAWINGS_POS_CURRENT DOUBLE, AMT_INST_MIN_REGULARITY DOUBLE,
        AMT_PAYMENT_CURRENT DOUBLE, AMT_PAYMENT_TOTAL_CURRENT DOUBLE,
        AMT_RECEIVABLE_PRINCIPAL DOUBLE, AMT_RECIVABLE DOUBLE, AMT_TOTAL_RECEIVABLE DOUBLE,
        CNT_DRAWINGS_ATM_CURRENT DOUBLE, CNT_DRAWINGS_CURRENT BIGINT,
        CNT_DRAWINGS_OTHER_CURRENT DOUBLE, CNT_DRAWINGS_POS_CURRENT DOUBLE,
        CNT_INSTALMENT_MATURE_CUM DOUBLE, NAME_CONTRACT_STATUS STRING, SK_DPD BIGINT,
        SK_DPD_DEF BIGINT""",
    "scoring_requests": "request_id STRING, sent_at TIMESTAMP, channel STRING, payload STRING",
    "feature_schema": "features STRING, type STRING",
}

POSITION = "_pos"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    with_position: bool = False,
    limit: int | None = None,
) -> DataFrame:
    """Read one source table with its declared types.

    Columns of the files beyond the declared ones follow with their own types.

    With ``with_position`` the frame gains ``_pos``: the row's 0-based
    position in the table, in file order. It comes from the Parquet row
    index of each file plus the row counts of the files before it (files in
    path order), so no global sort or single-task window is needed.

    ``limit`` keeps the first rows in that order; files that lie beyond it are
    not read.
    """
    path = table_path(tables_dir, name)
    df = spark.read.parquet(path)
    if name in SCHEMAS:
        declared = StructType.fromDDL(SCHEMAS[name])
        known = {f.name.lower() for f in declared}
        df = spark.read.schema(StructType([*declared, *(f for f in df.schema if f.name.lower() not in known)])).parquet(path)
    if limit is not None:
        df = with_file_position(df, limit).filter(F.col(POSITION) < limit)
        return df if with_position else df.drop(POSITION)
    return with_file_position(df) if with_position else df


def with_file_position(df: DataFrame, limit: int | None = None) -> DataFrame:
    """Add ``_pos``, the row's position in file order, to a Parquet scan.

    With ``limit``, files that start at that position or later are left out.
    """
    files = sorted(df.inputFiles())
    def numbered(rows: DataFrame) -> DataFrame:
        return rows.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))

    if len(files) <= 1:
        return numbered(df).withColumn(POSITION, F.col("_row")).drop("_file", "_row")
    # Row counts per file: one small row per file, bounded by the listing.
    counts = {r["_file"]: r["n"] for r in numbered(df).groupBy("_file").agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, running = [], 0
    for path in sorted(counts):
        if limit is not None and running >= limit:
            df = df.where(F.col("_metadata.file_path") < path)
            break
        offsets.append((path, running))
        running += counts[path]
    spark = df.sparkSession
    offset_df = spark.createDataFrame(offsets, "_file STRING, _offset BIGINT")
    return (numbered(df).join(F.broadcast(offset_df), "_file")
            .withColumn(POSITION, F.col("_offset") + F.col("_row"))
            .drop("_file", "_row", "_offset"))

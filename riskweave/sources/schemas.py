"""Declared schemas of the seven raw credit sources.

Integer columns are 64-bit, amounts double, categories string. Keys never reach later stages
when null: rows with a null key are quarantined at ingest.
"""

from __future__ import annotations

from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

_APPLICATION_COLUMNS = """
SK_ID_CURR bigint, TARGET bigint, NAME_CONTRACT_TYPE string, CODE_GENDER string,
FLAG_OWN_CAR string, FLAG_OWN_REALTY string, CNT_CHILDREN bigint, AMT_INCOME_TOTAL double,
AMT_CREDIT double, AMT_ANNUITY double, AMT_GOODS_PRICE double, NAME_TYPE_SUITE string,
NAME_INCOME_TYPE string, NAME_EDUCATION_TYPE string, NAME_FAMILY_STATUS string,
NAME_HOUSING_TYPE string, REGION_POPULATION_RELATIVE double, DAYS_BIRTH bigint,
DAYS_EMPLOYED bigint, DAYS_REGISTRATION double, DAYS_ID_PUBLISH bigint, OWN_CAR_AGE bigint,
OCCUPATION_TYPE string, CNT_FAM_MEMBERS bigint, REGION_RATING_CLIENT bigint,
REGION_RATING_CLIENT_W_CITY bigint, WEEKDAY_APPR_PROCESS_START string,
HOUR_APPR_PROCESS_START bigint, ORGANIZATION_TYPE string, EXT_SOURCE_1 double,
EXT_SOURCE_2 double, EXT_SOURCE_3 double, DEF_30_CNT_SOCIAL_CIRCLE bigint,
DAYS_LAST_PHONE_CHANGE bigint, FLAG_DOCUMENT_3 bigint, AMT_REQ_CREDIT_BUREAU_YEAR bigint
"""

_DDL = {
    "application_train": _APPLICATION_COLUMNS,
    "application_test": _APPLICATION_COLUMNS.replace(" TARGET bigint,", ""),
    "train_markup": "SK_ID_CURR bigint, SAMPLE string",
    "previous_application": """
        SK_ID_PREV bigint, SK_ID_CURR bigint, NAME_CONTRACT_TYPE string, AMT_ANNUITY double,
        AMT_APPLICATION double, AMT_CREDIT double, AMT_DOWN_PAYMENT double,
        AMT_GOODS_PRICE double, WEEKDAY_APPR_PROCESS_START string,
        HOUR_APPR_PROCESS_START bigint, NAME_CASH_LOAN_PURPOSE string,
        NAME_CONTRACT_STATUS string, DAYS_DECISION bigint, NAME_PAYMENT_TYPE string,
        CODE_REJECT_REASON string, NAME_CLIENT_TYPE string, NAME_GOODS_CATEGORY string,
        NAME_PORTFOLIO string, CHANNEL_TYPE string, CNT_PAYMENT bigint,
        NAME_YIELD_GROUP string, PRODUCT_COMBINATION string, DAYS_FIRST_DRAWING bigint,
        DAYS_FIRST_DUE bigint, DAYS_LAST_DUE_1ST_VERSION bigint, DAYS_LAST_DUE bigint,
        DAYS_TERMINATION bigint, NFLAG_INSURED_ON_APPROVAL bigint
    """,
    "bureau": """
        SK_ID_CURR bigint, SK_ID_BUREAU bigint, CREDIT_ACTIVE string, CREDIT_CURRENCY string,
        DAYS_CREDIT bigint, CREDIT_DAY_OVERDUE bigint, DAYS_CREDIT_ENDDATE bigint,
        DAYS_ENDDATE_FACT bigint, AMT_CREDIT_MAX_OVERDUE double, CNT_CREDIT_PROLONG bigint,
        AMT_CREDIT_SUM double, AMT_CREDIT_SUM_DEBT double, AMT_CREDIT_SUM_LIMIT double,
        AMT_CREDIT_SUM_OVERDUE double, CREDIT_TYPE string, DAYS_CREDIT_UPDATE bigint,
        AMT_ANNUITY double
    """,
    "bureau_balance": "SK_ID_BUREAU bigint, MONTHS_BALANCE bigint, STATUS string",
    "installments_payments": """
        SK_ID_PREV bigint, SK_ID_CURR bigint, NUM_INSTALMENT_VERSION bigint,
        NUM_INSTALMENT_NUMBER bigint, DAYS_INSTALMENT bigint, DAYS_ENTRY_PAYMENT bigint,
        AMT_INSTALMENT double, AMT_PAYMENT double
    """,
}

SOURCE_TABLES = tuple(_DDL)

_TYPES = {"bigint": LongType(), "double": DoubleType(), "string": StringType()}


def _schema(ddl: str) -> StructType:
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


SCHEMAS: dict[str, StructType] = {name: _schema(ddl) for name, ddl in _DDL.items()}

# Key columns per source; a row with any of them null is quarantined.
KEYS: dict[str, tuple[str, ...]] = {
    "application_train": ("SK_ID_CURR",),
    "application_test": ("SK_ID_CURR",),
    "train_markup": ("SK_ID_CURR",),
    "previous_application": ("SK_ID_PREV", "SK_ID_CURR"),
    "installments_payments": ("SK_ID_PREV", "SK_ID_CURR"),
    "bureau": ("SK_ID_BUREAU", "SK_ID_CURR"),
    "bureau_balance": ("SK_ID_BUREAU",),
}

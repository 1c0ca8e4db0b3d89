"""Column names and schemas of the reservoir tables.

The Portuguese column names are the data contract with the publisher and the
downstream dashboards, so they are kept verbatim.
"""

from pyspark.sql import types as T

# Descriptive text columns shared by the raw and trusted inflow tables.
TEXT_COLUMNS = [
    "nom_reservatorio",
    "tip_reservatorio",
    "nom_bacia",
    "nom_ree",
    "nom_subsistema",
]

# Integer identifiers.
CODE = "cod_resplanejamento"
SUBSYSTEM_ID = "id_subsistema"
OBS_DATE = "ena_data"
PROCESSING_DATE = "dt_processamento"
LOAD_TIME = "dt_carga"
INGEST_DAY = "dt"
SOURCE_FILE = "source_file"

# Inflow measures, in table order.
MEASURES = [
    "ena_bruta_res_mwmed",
    "ena_bruta_res_percentualmlt",
    "ena_armazenavel_res_mwmed",
    "ena_armazenavel_res_percentualmlt",
    "ena_queda_bruta",
    "mlt_ena",
]
GROSS = "ena_bruta_res_mwmed"
STORABLE = "ena_armazenavel_res_mwmed"

# The 14 raw data columns, in the order the source files and raw table use.
RAW_COLUMNS = [
    "nom_reservatorio",
    CODE,
    "tip_reservatorio",
    "nom_bacia",
    "nom_ree",
    SUBSYSTEM_ID,
    "nom_subsistema",
    OBS_DATE,
    *MEASURES,
]

# The landed table: raw columns plus the ingest day and the landed file path.
LANDED_COLUMNS = [*RAW_COLUMNS, INGEST_DAY, SOURCE_FILE]

# The 14 typed data columns in trusted-table order (ena_data after the measures).
TRUSTED_DATA_COLUMNS = [
    "nom_reservatorio",
    CODE,
    "tip_reservatorio",
    "nom_bacia",
    "nom_ree",
    SUBSYSTEM_ID,
    "nom_subsistema",
    *MEASURES,
    OBS_DATE,
]
TRUSTED_COLUMNS = [*TRUSTED_DATA_COLUMNS, PROCESSING_DATE, LOAD_TIME]

# Columns a merge overwrites on a key match: everything but the key and audit columns.
MERGE_ATTRIBUTES = [c for c in TRUSTED_DATA_COLUMNS if c not in (CODE, OBS_DATE)]

NUMERIC_COLUMNS = [CODE, SUBSYSTEM_ID, *MEASURES]
KEY = [CODE, OBS_DATE]

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in RAW_COLUMNS])
LANDED_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in LANDED_COLUMNS])


def _trusted_type(name):
    if name in (CODE, SUBSYSTEM_ID):
        return T.LongType()
    if name in MEASURES:
        return T.DoubleType()
    if name in (OBS_DATE, PROCESSING_DATE):
        return T.DateType()
    if name == LOAD_TIME:
        return T.TimestampType()
    return T.StringType()


TRUSTED_SCHEMA = T.StructType([T.StructField(c, _trusted_type(c)) for c in TRUSTED_COLUMNS])

# Stored-energy (EAR) staging table, 24 columns in table order.
EAR_DOUBLE_COLUMNS = [
    "ear_total_mwmes",
    "ear_maxima_total_mwmes",
    "ear_reservatorio_percentual",
    "val_contribearbacia",
    "val_contribearsin",
    "ear_reservatorio_subsistema_proprio_mwmes",
    "ear_reservatorio_subsistema_jusante_mwmes",
    "earmax_reservatorio_subsistema_proprio_mwmes",
    "earmax_reservatorio_subsistema_jusante_mwmes",
    "val_contribearmaxbacia",
    "val_contribearsubsistema",
    "val_contribearmaxsubsistema",
    "val_contribearsubsistemajusante",
    "val_contribearmaxsubsistemajusante",
    "val_contribearmaxsin",
]
EAR_COLUMNS = [
    "ear_data",
    CODE,
    "nom_reservatorio",
    "ear_total_mwmes",
    "ear_maxima_total_mwmes",
    "ear_reservatorio_percentual",
    "val_contribearbacia",
    "val_contribearsin",
    "nom_bacia",
    "nom_subsistema",
    "nom_ree",
    "tip_reservatorio",
    "ear_reservatorio_subsistema_proprio_mwmes",
    "ear_reservatorio_subsistema_jusante_mwmes",
    "earmax_reservatorio_subsistema_proprio_mwmes",
    "earmax_reservatorio_subsistema_jusante_mwmes",
    "val_contribearmaxbacia",
    "val_contribearsubsistema",
    "val_contribearmaxsubsistema",
    "val_contribearsubsistemajusante",
    "val_contribearmaxsubsistemajusante",
    "val_contribearmaxsin",
    "file_source",
    "ingestion_timestamp",
]
EAR_OPTIONAL = ["nom_ree", "file_source", "ingestion_timestamp"]
EAR_REQUIRED = [c for c in EAR_COLUMNS if c not in EAR_OPTIONAL]
# Maximum text lengths from the stored-energy data dictionary.
EAR_TEXT_LIMITS = {
    "nom_reservatorio": 20,
    "nom_bacia": 15,
    "nom_subsistema": 20,
    "nom_ree": 20,
    "tip_reservatorio": 40,
}
EAR_DESCRIPTIVE = ["nom_reservatorio", "nom_bacia", "nom_subsistema", "nom_ree", "tip_reservatorio"]

# Historical volume readings.
HISTORY_COLUMNS = ["date", "reservoir_id", "volume", "percentage", "created_at"]
HISTORY_REQUIRED = ["date", "reservoir_id", "created_at"]

"""Schema definitions for the water utility's tables.

Volumes are in cubic metres. Timestamps are local time at a fixed UTC-6 offset, except `recibido_utc`.
"""

from collections.abc import Sequence

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def only(source_schema: StructType, column_names: Sequence[str]) -> StructType:
    """Return a schema containing only `column_names`, in the given order."""
    return StructType([source_schema[name] for name in column_names])


# Maps each census count column to the population column used as its denominator.
CENSUS_DENOMINATORS = {
    "p_nacoe": "poblacion",
    "p_vivoe": "poblacion",
    "p_3ym_hli": "pob_3ymas",
    "p_3ym_hli_nhe": "pob_3ymas",
    "p_3ym_hli_he": "pob_3ymas",
    "p_afromex": "poblacion",
    "p_12ym_solt": "p_12ymas",
    "p_12ym_casada": "p_12ymas",
    "p_12ym_sepa": "p_12ymas",
    "p_catolica": "poblacion",
    "p_crieva": "poblacion",
    "p_otrasrel": "poblacion",
    "p_sinrel": "poblacion",
}

# Zone reference table, with built-up area and land use.
AREAS = schema(alcaldia=TEXT, superficie_km2=DOUBLE, vocacion_principal=TEXT)

CENSUS = schema(
    alcaldia=TEXT,
    poblacion=LONG,
    pob_3ymas=LONG,
    p_12ymas=LONG,
    **dict.fromkeys(CENSUS_DENOMINATORS, LONG),
)

# Manually maintained lookup table of zone name aliases.
ALIASES = schema(variante=TEXT, alcaldia=TEXT)

# Billed consumption per meter (`id_toma`) and period, including duplicates and corrections.
CONSUMPTION = schema(
    id_lectura=LONG,
    id_toma=LONG,
    alcaldia=TEXT,
    uso=TEXT,
    periodo=DATE,
    consumo_total=DOUBLE,
    fecha_lectura=TIMESTAMP_NTZ,
    fecha_carga=TIMESTAMP_NTZ,
    este_m=INT,
    norte_m=INT,
    observacion=TEXT,
)

# Fault reports submitted by residents, including every ingested version.
REPORTS = schema(
    folio=LONG,
    alcaldia=TEXT,
    tipo_falla=TEXT,
    fecha_reporte=TIMESTAMP_NTZ,
    fecha_atencion=TIMESTAMP_NTZ,
    fecha_carga=TIMESTAMP_NTZ,
    este_m=INT,
    norte_m=INT,
    descripcion=TEXT,
)

# Bulk water deliveries to zones.
SUPPLY = schema(
    id_entrega=LONG,
    alcaldia=TEXT,
    fuente=TEXT,
    periodo=DATE,
    fecha_corte=TIMESTAMP_NTZ,
    volumen_m3=DOUBLE,
)

RESERVOIR_READINGS = schema(
    id=LONG, reservoir_id=LONG, ts=TIMESTAMP_NTZ, stored_m3=DOUBLE, capacity_m3=DOUBLE
)

# Zone analyses published to the dashboards, including non-anomalous zones.
PUBLISHED_ANALYSES = schema(
    id=LONG,
    alcaldia=TEXT,
    poblacion=LONG,
    consumo_total=DOUBLE,
    desviacion_consumo=DOUBLE,
    es_anomalia=BOOLEAN,
    riesgo=TEXT,
    fecha_analisis=TIMESTAMP_NTZ,
)

# Readers derive the risk class themselves, so they also accept analyses stored without it.
ANALYSES = StructType([field for field in PUBLISHED_ANALYSES if field.name != "riesgo"])

CONTACT_FIELDS = ["nombre", "email", "empresa", "interes", "mensaje", "status"]
_CONTACT_FIELD_TYPES = dict.fromkeys(CONTACT_FIELDS, TEXT)

LEADS = schema(id=LONG, **_CONTACT_FIELD_TYPES, fecha_registro=TIMESTAMP_NTZ)

LEAD_FORMS = schema(
    id_envio=LONG, id=LONG, **_CONTACT_FIELD_TYPES, recibido_utc=TIMESTAMP_NTZ
)

STATUS_CHANGES = schema(
    seq=LONG, id=LONG, nuevo_estatus=TEXT, fecha_cambio=TIMESTAMP_NTZ
)

SCENARIOS = schema(scenario=TEXT, tariff=DOUBLE, repair_capacity=DOUBLE)

TABLES = {
    "superficie": AREAS,
    "demografico": CENSUS,
    "aliases": ALIASES,
    "consumo": CONSUMPTION,
    "reportes": REPORTS,
    "suministro": SUPPLY,
    "reservoir_readings": RESERVOIR_READINGS,
    "anomalias": ANALYSES,
    "leads": LEADS,
    "lead_forms": LEAD_FORMS,
    "status_changes": STATUS_CHANGES,
    "scenarios": SCENARIOS,
}

"""Table schemas, key columns and column name mappings.

A *line* is one delivery line item. A *slice* is the partition for one country and day, the unit in
which totals are published and overwritten. A *load* is the set of lines for one vehicle and route
within a slice.
"""

from collections.abc import Mapping

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SLICE = ("country", "process_date")
LOAD = (*SLICE, "transport_id", "route_id")
BUSINESS_KEY = (*LOAD, "delivery_type", "material_id", "quantity")
TOTALS_KEY = (*LOAD, "material_id", "unit_price")
COUNTRY_MONTH = ("country", "process_year", "process_month")
UNIT_MEASURES = ("routine_units", "bonus_units", "total_units")
FOLDER_LEVELS = ("day", "country")

PRICE = DecimalType(10, 2)


def _struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_LINE_TYPES = {
    "country": StringType(),
    "process_date": StringType(),
    "transport_id": IntegerType(),
    "route_id": IntegerType(),
    "delivery_type": StringType(),
    "material_id": StringType(),
    "unit_price": PRICE,
    "quantity": IntegerType(),
    "unit": StringType(),
}
_UNIT_TOTALS_TYPES = {
    "country": StringType(),
    "process_date": DateType(),
    "transport_id": IntegerType(),
    "route_id": IntegerType(),
    "material_id": StringType(),
    "unit_price": PRICE,
    "base_unit": StringType(),
    "routine_units": LongType(),
    "bonus_units": LongType(),
    "total_units": LongType(),
}
_LONG_ID_TYPES = {"transport_id": LongType(), "route_id": LongType()}

LINE_COLUMNS = tuple(_LINE_TYPES)
LINE_SCHEMA = _struct(**_LINE_TYPES)
FEED_SCHEMA = _struct(feed_id=LongType(), received_at=TimestampNTZType(), **_LINE_TYPES)
UNIT_TOTALS_SCHEMA = _struct(**_UNIT_TOTALS_TYPES)
TOTALS_SCHEMA = _struct(
    **_UNIT_TOTALS_TYPES,
    process_year=IntegerType(),
    process_month=IntegerType(),
    has_bonus=BooleanType(),
)

TABLE_SCHEMAS = {
    "deliveries": LINE_SCHEMA,
    "delivery_csv": _struct(
        file_name=StringType(), line_no=LongType(), line_text=StringType()
    ),
    "delivery_resends": _struct(**_LINE_TYPES, revision=IntegerType()),
    "delivery_feed": FEED_SCHEMA,
    "stored_totals": UNIT_TOTALS_SCHEMA,
    "pilot_deliveries": _struct(**_LINE_TYPES | _LONG_ID_TYPES),
    "pilot_totals": _struct(**_UNIT_TOTALS_TYPES | _LONG_ID_TYPES),
    "run_requests": _struct(
        request_id=LongType(),
        start_date=StringType(),
        end_date=StringType(),
        country=StringType(),
    ),
    "unit_factors": _struct(unit=StringType(), factor=IntegerType()),
    "delivery_classes": _struct(
        delivery_type=StringType(), delivery_class=StringType()
    ),
}

# Input column aliases used by Spanish-language depots.
SPANISH_ALIASES = {
    "pais": "country",
    "país": "country",
    "fecha_proceso": "process_date",
    "transporte": "transport_id",
    "ruta": "route_id",
    "tipo_entrega": "delivery_type",
    "material": "material_id",
    "código_art.": "material_id",
    "precio": "unit_price",
    "cantidad": "quantity",
    "unidad": "unit",
}

# Output column names for Spanish-language consumers.
SPANISH_NAMES = {
    "country": "pais",
    "process_date": "fecha_proceso",
    "transport_id": "transporte_id",
    "route_id": "ruta_id",
    "material_id": "material_id",
    "unit_price": "precio_unitario",
    "base_unit": "unidad_base",
    "routine_units": "unidades_rutina",
    "bonus_units": "unidades_bonificacion",
    "total_units": "total_unidades",
    "process_year": "anio_proceso",
    "process_month": "mes_proceso",
    "has_bonus": "es_bonificada",
}


def names_in_files(column_names: Mapping[str, str]) -> dict[str, str]:
    """Map each published column to its name in the data files.

    `country` is renamed because it would collide with the partition column.
    """
    default_names = {name: name for name in TOTALS_SCHEMA.names}
    return {**default_names, "country": "country_text", **column_names}

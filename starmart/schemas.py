"""Declared schemas of the operational sources and of the warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "bigint": T.LongType(), "int": T.IntegerType(), "double": T.DoubleType(), "string": T.StringType(),
    "boolean": T.BooleanType(), "date": T.DateType(), "timestamp": T.TimestampType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def _schema(spec: str) -> T.StructType:
    """Schema from ``"name type, name type"`` text (flat columns, all nullable)."""
    fields = []
    for part in spec.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


# Operational source tables, as the warehouse jobs read them.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "ciudad": _schema("ciudad_id bigint, nombre string, departamento_id bigint, departamento string"),
    "tipo_vehiculo": _schema("id bigint, nombre string"),
    "estado": _schema("id bigint, nombre string, descripcion string"),
    "tipo_novedad": _schema("id bigint, nombre string"),
    "cliente": _schema("cliente_id bigint, nombre string, nit_cliente string, sector string, tipo_cliente string"),
    "sede": _schema("sede_id bigint, nombre string, direccion string, telefono string, cliente_id bigint, ciudad_id bigint"),
    "usuario": _schema("id bigint, sede_id bigint"),
    "mensajero": _schema(
        "id bigint, user_id bigint, activo boolean, telefono string, ciudad_operacion_id bigint, "
        "username string, first_name string, last_name string"),
    "servicio": _schema(
        "id bigint, fecha_solicitud date, hora_solicitud string, mensajero_id bigint, cliente_id bigint, "
        "usuario_id bigint, tipo_vehiculo_id bigint, es_prueba boolean, activo boolean"),
    "estado_servicio": _schema("servicio_id bigint, estado_id bigint, fecha date, hora string, es_prueba boolean"),
    "documento": _schema("servicio_id bigint"),
    "novedad": _schema(
        "id bigint, fecha_novedad timestamp, tipo_novedad_id bigint, servicio_id bigint, mensajero_id bigint, "
        "es_prueba boolean, descripcion string"),
}

# Tables whose first column is a key (never NULL, never repeated).
KEYED_SOURCES = [n for n in SOURCE_SCHEMAS if n not in ("estado_servicio", "documento")]

# Tables that only some jobs read: agreed service levels, and days off that replace the built-in holidays.
AGREEMENT_SCHEMAS: dict[str, T.StructType] = {
    "sla_limits": _schema("id_cliente bigint, phase string, max_minutes bigint"),
    "holidays": _schema("d date, holiday string"),
}

# Warehouse tables: six dimensions and two facts.
WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    "dim_fecha": _schema(
        "key_dim_fecha bigint, date timestamp_ntz, year int, month int, day int, weekday int, quarter int, "
        "day_of_year int, day_of_month int, month_str string, day_str string, date_str string, "
        "is_Holiday boolean, holiday string, weekend boolean, saved date"),
    "dim_tiempo": _schema("key_dim_tiempo bigint, hora int, franja_horaria string, periodo_dia string, saved date"),
    "dim_ubicacion": _schema(
        "key_dim_ubicacion bigint, id_sede bigint, sede_nombre string, sede_direccion string, sede_telefono string, "
        "id_cliente bigint, nombre_cliente string, nit_cliente string, sector_cliente string, tipo_cliente string, "
        "id_ciudad bigint, ciudad string, id_departamento bigint, departamento string, saved date"),
    "dim_mensajero": _schema(
        "key_dim_mensajero bigint, id_mensajero bigint, username string, nombre string, telefono string, "
        "activo boolean, id_ciudad_operacion bigint, ciudad_operacion string, tipo_vehiculo string, saved date"),
    "dim_estado": _schema("key_dim_estado bigint, id_estado bigint, nombre string, descripcion string, saved date"),
    "dim_tipo_novedad": _schema("key_dim_tipo_novedad bigint, id_tipo_novedad bigint, nombre string, saved date"),
    "hecho_servicios": _schema(
        "key_hecho_servicios bigint, id_servicio bigint, key_dim_fecha bigint, key_dim_tiempo bigint, "
        "key_dim_ubicacion bigint, key_dim_mensajero bigint, key_dim_estado bigint, cantidad_servicios int, "
        "cantidad_paquetes int, tiempo_total_minutos double, tiempo_fase_asignacion double, "
        "tiempo_fase_recogida double, tiempo_fase_entrega double, tiempo_fase_cierre double, "
        "es_prueba boolean, saved date"),
    "hecho_novedades": _schema(
        "key_hecho_novedades bigint, id_novedad bigint, key_dim_fecha bigint, key_dim_tiempo bigint, "
        "key_dim_ubicacion bigint, key_dim_mensajero bigint, key_dim_tipo_novedad bigint, key_dim_estado bigint, "
        "cantidad_novedades int, es_prueba boolean, saved date"),
}

DIMENSIONS = ["dim_fecha", "dim_tiempo", "dim_ubicacion", "dim_mensajero", "dim_estado", "dim_tipo_novedad"]
FACTS = ["hecho_servicios", "hecho_novedades"]
WAREHOUSE_TABLES = DIMENSIONS + FACTS

# Natural id of each dimension (the column its surrogate key numbers).
DIMENSION_NATURAL_KEYS = {
    "dim_fecha": "date",
    "dim_tiempo": "hora",
    "dim_ubicacion": "id_sede",
    "dim_mensajero": "id_mensajero",
    "dim_estado": "id_estado",
    "dim_tipo_novedad": "id_tipo_novedad",
}

FACT_NATURAL_KEYS = {"hecho_servicios": "id_servicio", "hecho_novedades": "id_novedad"}

# Foreign keys of each fact: column -> referenced dimension.
FACT_FOREIGN_KEYS = {
    "hecho_servicios": {
        "key_dim_fecha": "dim_fecha", "key_dim_tiempo": "dim_tiempo", "key_dim_ubicacion": "dim_ubicacion",
        "key_dim_mensajero": "dim_mensajero", "key_dim_estado": "dim_estado",
    },
    "hecho_novedades": {
        "key_dim_fecha": "dim_fecha", "key_dim_tiempo": "dim_tiempo", "key_dim_ubicacion": "dim_ubicacion",
        "key_dim_mensajero": "dim_mensajero", "key_dim_tipo_novedad": "dim_tipo_novedad",
        "key_dim_estado": "dim_estado",
    },
}


def surrogate_key_of(table: str) -> str:
    return f"key_{table}"

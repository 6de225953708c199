"""Column definitions of the air-traffic statistics.

The dataset keeps the agency's Portuguese column names, and every consumer
relies on them, so every name below is spelled exactly as published.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 38 columns of the raw statistics file, in staging order.  Every raw
# column is text so that a malformed value can never fail a load.
RAW_COLUMNS: tuple[str, ...] = (
    "empresa_sigla",
    "empresa_nome",
    "empresa_nacionalidade",
    "ano",
    "mes",
    "aeroporto_de_origem_sigla",
    "aeroporto_de_origem_nome",
    "aeroporto_de_origem_uf",
    "aeroporto_de_origem_regiao",
    "aeroporto_de_origem_pais",
    "aeroporto_de_origem_continente",
    "aeroporto_de_destino_sigla",
    "aeroporto_de_destino_nome",
    "aeroporto_de_destino_uf",
    "aeroporto_de_destino_regiao",
    "aeroporto_de_destino_pais",
    "aeroporto_de_destino_continente",
    "natureza",
    "grupo_de_voo",
    "passageiros_pagos",
    "passageiros_gratis",
    "carga_paga_kg",
    "carga_gratis_kg",
    "correio_kg",
    "ask",
    "rpk",
    "atk",
    "rtk",
    "combustivel_litros",
    "distancia_voada_km",
    "decolagens",
    "carga_paga_km",
    "carga_gratis_km",
    "correio_km",
    "assentos",
    "payload",
    "horas_voadas",
    "bagagem_kg",
)

# Raw measures parsed as whole numbers.
INTEGER_COLUMNS: tuple[str, ...] = (
    "ano",
    "mes",
    "passageiros_pagos",
    "passageiros_gratis",
    "decolagens",
    "assentos",
)

# Raw measures parsed as decimal numbers.
DECIMAL_COLUMNS: tuple[str, ...] = (
    "carga_paga_kg",
    "carga_gratis_kg",
    "correio_kg",
    "ask",
    "rpk",
    "atk",
    "rtk",
    "combustivel_litros",
    "distancia_voada_km",
    "carga_paga_km",
    "carga_gratis_km",
    "correio_km",
    "payload",
    "horas_voadas",
    "bagagem_kg",
)

# Measures only: the numeric raw columns other than the period.
MEASURE_COLUMNS: tuple[str, ...] = tuple(
    c for c in RAW_COLUMNS if c in INTEGER_COLUMNS[2:] or c in DECIMAL_COLUMNS
)

# Raw state and region columns, stripped of surrounding whitespace and
# turned to NULL when blank.
TRIMMED_COLUMNS: tuple[str, ...] = (
    "aeroporto_de_origem_uf",
    "aeroporto_de_origem_regiao",
    "aeroporto_de_destino_uf",
    "aeroporto_de_destino_regiao",
)


def typed_name(raw_name: str) -> str:
    """Name of a raw column in the typed flights table."""
    if raw_name == "grupo_de_voo":
        return "grupo_voo"
    return raw_name.replace("aeroporto_de_", "aeroporto_", 1)


FLIGHT_COLUMNS: tuple[str, ...] = tuple(typed_name(c) for c in RAW_COLUMNS)

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

# A delivered feed file carries the raw columns plus its file name and
# arrival instant.
FEED_SCHEMA = T.StructType(
    [T.StructField("arquivo", T.StringType(), True), T.StructField("recebido_em", T.TimestampType(), True)]
    + list(RAW_SCHEMA.fields)
)
FEED_COLUMNS: tuple[str, ...] = tuple(f.name for f in FEED_SCHEMA.fields)


def _flight_type(name: str) -> T.DataType:
    if name in INTEGER_COLUMNS:
        return T.LongType()
    if name in DECIMAL_COLUMNS:
        return T.DoubleType()
    return T.StringType()


FLIGHT_SCHEMA = T.StructType(
    [T.StructField(typed_name(c), _flight_type(c), True) for c in RAW_COLUMNS]
)

ORIGIN = ("aeroporto_origem_sigla", "aeroporto_origem_nome", "aeroporto_origem_uf",
          "aeroporto_origem_regiao", "aeroporto_origem_pais")
DESTINATION = ("aeroporto_destino_sigla", "aeroporto_destino_nome", "aeroporto_destino_uf",
               "aeroporto_destino_regiao", "aeroporto_destino_pais")
# Both endpoints as they identify a route in the marts.
ENDPOINTS: tuple[str, ...] = ORIGIN + DESTINATION
ORIGIN_CODE = "aeroporto_origem_sigla"
DESTINATION_CODE = "aeroporto_destino_sigla"

# Grain of the monthly route mart.
ROUTE_MONTH_KEYS: tuple[str, ...] = ("ano", "mes", "natureza") + ENDPOINTS
# Grain of the annual route roll-up.
ROUTE_DIMS: tuple[str, ...] = ("ano", "natureza") + ENDPOINTS
# Year and airport pair: the key that links carriers to routes.
ROUTE_KEY: tuple[str, ...] = ("ano", ORIGIN_CODE, DESTINATION_CODE)
# Grain of the carrier market mart.
MARKET_KEYS: tuple[str, ...] = (
    "ano", "mes", "natureza", "empresa_sigla", "empresa_nome", "empresa_nacionalidade",
)
# Grain of the regional roll-up.
REGION_KEYS: tuple[str, ...] = ("ano", "mes", "aeroporto_origem_uf", "aeroporto_origem_regiao")

# The seven additive totals carried from the monthly route mart into the
# roll-ups; the first four are whole numbers.
TOTALS: tuple[str, ...] = (
    "total_decolagens",
    "total_passageiros_pagos",
    "total_passageiros_gratis",
    "total_passageiros",
    "total_carga_paga_kg",
    "total_ask",
    "total_rpk",
)
INTEGER_TOTALS: tuple[str, ...] = TOTALS[:4]

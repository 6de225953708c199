"""Small hand-built inputs with known results.

All codes, names and figures are made up for the tests.
"""

from __future__ import annotations

from aerolume.schema import RAW_COLUMNS, RAW_SCHEMA

# Made-up golden rows: carrier, ano, mes, natureza, origin, origin state,
# destination, paid, free, departures, ask, rpk.  Quotes in comments mark
# significant whitespace.
GOLDEN = [
    ("AA", "2019", "1", "DOM", "SBGR", "SP", "SBRJ", "100", "10", "2", "1000", "800"),
    ("BB", "2019", "1", "DOM", "SBGR", " SP ", "SBRJ", "50", None, "1", "1000", "400"),
    ("AA", "2019", "2", "DOM", "SBGR", "SP", "SBRJ", "70", None, "1", "500", "300"),
    ("CC", "2019", "2", "DOM", "SBGR", "SP", "SBRJ", "n/d", None, "1", None, None),
    ("AA", "2019", "1", "INT", "SBGR", "SP", "SBRJ", "30", "0", "1", "0", "10"),
    ("AA", "2019", "1", "DOM", "SBRJ", "RJ", "SBGR", "160", "0", "3", "2000", "1000"),
    ("BB", "2019", "1", "INT", "KMIA", " ", "SBGR", "5", "0", "1", "1,5", "10"),
    ("AA", "2019", "1", "DOM", "", None, "SBGR", "9", "0", "1", "100", "50"),
    ("H", "ANO", "MES", "H", "H", "H", "H", "H", "H", "H", "H", "H"),
    ("AA", "2020", "", "DOM", "SBGR", "SP", "SBRJ", "1", "0", "1", "1", "1"),
    ("AA", "2020", "4", "DOM", "SBGR", "SP", "ZZZZ", "0", "0", "1", "0", "0"),
]

# States of the made-up destination codes.
DESTINATION_STATES = {"SBRJ": "RJ", "SBGR": "SP", "ZZZZ": None, "H": "H"}


def golden_raw_rows() -> list[tuple]:
    rows = []
    for carrier, ano, mes, nat, orig, uf, dest, paid, free, dep, ask, rpk in GOLDEN:
        values = dict.fromkeys(RAW_COLUMNS)
        values.update({
            "empresa_sigla": carrier,
            "empresa_nome": f"Empresa {carrier}",
            "empresa_nacionalidade": "BRASILEIRA",
            "ano": ano,
            "mes": mes,
            "aeroporto_de_origem_sigla": orig,
            "aeroporto_de_origem_nome": f"Aeroporto {orig}",
            "aeroporto_de_origem_uf": uf,
            "aeroporto_de_origem_regiao": uf,
            "aeroporto_de_origem_pais": "BRASIL",
            "aeroporto_de_destino_sigla": dest,
            "aeroporto_de_destino_nome": f"Aeroporto {dest}",
            "aeroporto_de_destino_uf": DESTINATION_STATES.get(dest),
            "aeroporto_de_destino_regiao": DESTINATION_STATES.get(dest),
            "aeroporto_de_destino_pais": "BRASIL",
            "natureza": nat,
            "passageiros_pagos": paid,
            "passageiros_gratis": free,
            "decolagens": dep,
            "ask": ask,
            "rpk": rpk,
        })
        rows.append(tuple(values[c] for c in RAW_COLUMNS))
    return rows


def golden_raw(spark):
    return spark.createDataFrame(golden_raw_rows(), RAW_SCHEMA)


# Made-up airport directory rows in file order: ident, latitude, longitude.
GOLDEN_AIRPORTS = [
    (1, 2, "SBGR", None, "-40.0"),
    (2, 3, "SBGR", "-23.5", "-46.5"),
    (3, 4, "SBGR", "1.0", "1.0"),
    (4, 5, "SBRJ", "-22.9", "-43.2"),
    (5, 6, None, "0.0", "0.0"),
]


def golden_airports(spark):
    return spark.createDataFrame(GOLDEN_AIRPORTS, "id bigint, line_no bigint, ident string, latitude_deg string, longitude_deg string")

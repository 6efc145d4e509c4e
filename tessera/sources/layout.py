"""The school file's columns and their types.

The census school file is read as text and typed by column name: codes and
counts are integers, coordinates are decimal-comma doubles, ``IN_*`` flags are
booleans written as 1/0, the postal code stays text (its leading zeros
matter) and everything else is text.
"""

from __future__ import annotations

# Known columns of the school file, in the order the parsed table presents them.
SCHOOL_COLUMNS = (
    ("NU_ANO_CENSO", "int"),
    ("NO_REGIAO", "string"),
    ("CO_REGIAO", "int"),
    ("NO_UF", "string"),
    ("SG_UF", "string"),
    ("CO_UF", "int"),
    ("NO_MUNICIPIO", "string"),
    ("CO_MUNICIPIO", "bigint"),
    ("NO_ENTIDADE", "string"),
    ("CO_ENTIDADE", "bigint"),
    ("TP_DEPENDENCIA", "int"),
    ("TP_CATEGORIA_ESCOLA_PRIVADA", "int"),
    ("TP_LOCALIZACAO", "int"),
    ("TP_SITUACAO_FUNCIONAMENTO", "int"),
    ("DT_ANO_LETIVO_INICIO", "string"),
    ("DT_ANO_LETIVO_TERMINO", "string"),
    ("DS_ENDERECO", "string"),
    ("NO_BAIRRO", "string"),
    ("CO_CEP", "string"),
    ("NU_LATITUDE", "double"),
    ("NU_LONGITUDE", "double"),
    ("IN_AGUA_POTAVEL", "boolean"),
    ("IN_ENERGIA_REDE_PUBLICA", "boolean"),
    ("IN_BIBLIOTECA", "boolean"),
    ("IN_LABORATORIO_INFORMATICA", "boolean"),
    ("IN_INTERNET", "boolean"),
    ("QT_SALAS_UTILIZADAS", "int"),
    ("QT_MAT_BAS", "int"),
    ("QT_MAT_INF", "int"),
    ("QT_MAT_FUND", "int"),
    ("QT_MAT_MED", "int"),
    ("QT_MAT_PROF", "int"),
    ("QT_DOC_BAS", "int"),
    ("QT_TUR_BAS", "int"),
)

SCHOOL_FIELD_NAMES = tuple(name for name, _ in SCHOOL_COLUMNS)

# Columns of the stored history table (typed rows from earlier loads).
HISTORY_COLUMNS = (
    "NU_ANO_CENSO",
    "CO_ENTIDADE",
    "NO_ENTIDADE",
    "CO_MUNICIPIO",
    "SG_UF",
    "TP_DEPENDENCIA",
    "TP_LOCALIZACAO",
    "TP_SITUACAO_FUNCIONAMENTO",
    "IN_INTERNET",
    "QT_MAT_BAS",
    "QT_MAT_INF",
    "QT_MAT_FUND",
    "QT_MAT_MED",
    "QT_DOC_BAS",
    "QT_TUR_BAS",
    "NU_LATITUDE",
    "NU_LONGITUDE",
    "CO_CEP",
)


def type_for(name: str) -> str:
    """A column's listed type, or for columns not listed the one its prefix stands for."""
    known = dict(SCHOOL_COLUMNS)
    if name in known:
        return known[name]
    if name.startswith("IN_"):
        return "boolean"
    if name.startswith(("CO_", "NU_", "TP_", "QT_")):
        return "bigint"
    return "string"


def layout(columns=None) -> tuple[tuple[str, str], ...]:
    """(name, type) pairs for ``columns``, defaulting to the known layout."""
    if columns is None:
        return SCHOOL_COLUMNS
    return tuple((name, type_for(name)) for name in columns)

"""Country codes and names → ISO 3166-1 alpha-2."""

from __future__ import annotations

import unicodedata
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelspark.functions.services import sql_name, sql_string
from parcelspark.functions.text import _ACCENTED, _PLAIN, trim_sql

# Country names (Spanish, English and Italian, upper case, with and without
# accents) and their ISO codes.  Matching is exact after trimming and
# upper-casing; two-letter codes pass through unchanged.
COUNTRY_NAME_TO_ISO2 = {
    "ESPAÑA": "ES", "SPAIN": "ES",
    "PORTUGAL": "PT",
    "FRANCIA": "FR", "FRANCE": "FR",
    "ALEMANIA": "DE", "GERMANY": "DE",
    "ITALIA": "IT", "ITALY": "IT",
    "REINO UNIDO": "GB", "UNITED KINGDOM": "GB", "INGLATERRA": "GB",
    "PAÍSES BAJOS": "NL", "PAISES BAJOS": "NL", "HOLANDA": "NL",
    "BÉLGICA": "BE", "BELGICA": "BE", "BELGIUM": "BE",
    "ANDORRA": "AD",
    "AUSTRIA": "AT",
    "SUIZA": "CH", "SWITZERLAND": "CH",
    "POLONIA": "PL", "POLAND": "PL",
    "DINAMARCA": "DK",
    "SUECIA": "SE",
    "NORUEGA": "NO",
    "IRLANDA": "IE", "IRELAND": "IE",
    "GRECIA": "GR", "GREECE": "GR",
    "FINLANDIA": "FI",
    "REPÚBLICA CHECA": "CZ", "REPUBLICA CHECA": "CZ", "CHEQUIA": "CZ",
    "HUNGRÍA": "HU", "HUNGRIA": "HU",
    "RUMANÍA": "RO", "RUMANIA": "RO",
    "ESLOVAQUIA": "SK",
    "ESLOVENIA": "SI",
    "LITUANIA": "LT",
    "LETONIA": "LV",
    "ESTONIA": "EE",
    "BULGARIA": "BG",
    "CROACIA": "HR",
    "LUXEMBURGO": "LU", "LUXEMBOURG": "LU",
    "MALTA": "MT",
    "CHIPRE": "CY",
    "ESTADOS UNIDOS": "US", "USA": "US", "UNITED STATES": "US",
    "MARRUECOS": "MA",
    "ANDORRA, PRINCIPADO DE": "AD",
    "REGNO UNITO": "GB",
    "GERMANIA": "DE",
    "OLANDA": "NL", "PAESI BASSI": "NL",
    "BELGIO": "BE",
    "SPAGNA": "ES",
    "SVIZZERA": "CH",
}

_UNACCENTED_NAMES = {
    unicodedata.normalize("NFKD", k).encode("ascii", "ignore").decode(): v for k, v in COUNTRY_NAME_TO_ISO2.items()
}


def _map_sql(mapping: dict[str, str]) -> str:
    return "map(" + ", ".join(f"{sql_string(k)}, {sql_string(v)}" for k, v in mapping.items()) + ")"


def to_iso2_sql(value_sql: str) -> str:
    u = f"upper({trim_sql(value_sql)})"
    folded = f"upper(translate(regexp_replace({u}, '\\\\p{{M}}+', ''), '{_ACCENTED}', '{_PLAIN}'))"
    return (f"CASE WHEN {u} RLIKE '^\\\\p{{L}}{{2}}$' THEN {u} "
            f"WHEN {u} <> '' THEN coalesce(try_element_at({_map_sql(COUNTRY_NAME_TO_ISO2)}, {u}), "
            f"try_element_at({_map_sql(_UNACCENTED_NAMES)}, {folded})) END")


def to_iso2(c) -> Column:
    """Trim and upper-case; a two-letter alphabetic value passes as is, otherwise
    an exact name match (as written, else with accents removed) gives the ISO
    code; unknown, blank or null → null.  ``c`` is a column name."""
    return F.expr(to_iso2_sql(sql_name(c)))

"""Code-to-label dictionaries of the election model, and the recode expression.

Matching is exact (case and accents included); a code missing from a
dictionary becomes NULL.  The labels are the published target vocabulary,
kept verbatim, including the spelling ``legaly_separated``.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Candidate marital status (ds_estado_civil) -> label.
MARITAL_STATUS = {
    "CASADO(A)": "married",
    "DIVORCIADO(A)": "divorced",
    "SEPARADO(A) JUDICIALMENTE": "legaly_separated",
    "SOLTEIRO(A)": "single",
    "VIÚVO(A)": "widower",
}

# Candidate skin colour (ds_cor_raca) -> label.
SKIN_COLOR = {
    "AMARELA": "yellow",
    "BRANCA": "white",
    "INDÍGENA": "indigenous",
    "NÃO INFORMADO": "not_informed",
    "PARDA": "brown",
    "PRETA": "black",
}

# Candidate gender (ds_genero) -> label.
GENDER = {
    "FEMININO": "female",
    "MASCULINO": "male",
}

# Candidate education (ds_grau_instrucao) -> label.
EDUCATIONAL_LEVEL = {
    "ANALFABETO": "illiterate",
    "LÊ E ESCREVE": "reads_and_writes",
    "ENSINO FUNDAMENTAL COMPLETO": "complete_elementary_school",
    "ENSINO FUNDAMENTAL INCOMPLETO": "incomplete_elementary_school",
    "ENSINO MÉDIO COMPLETO": "complete_high_school",
    "ENSINO MÉDIO INCOMPLETO": "incomplete_high_school",
    "SUPERIOR COMPLETO": "complete_university",
    "SUPERIOR INCOMPLETO": "incomplete_university",
}

# Election coverage (tp_abrangencia) -> label.
COVERAGE_TYPE = {
    "E": "state",
    "M": "municipal",
    "F": "federal",
}

# Office (ds_cargo) -> label.
OFFICE = {
    "DEPUTADO ESTADUAL": "state_congressman",
    "SENADOR": "senator",
    "PREFEITO": "mayor",
    "DEPUTADO FEDERAL": "federal_congressman",
    "VEREADOR": "city_councilor",
    "PRESIDENTE": "president",
    "GOVERNADOR": "governor",
    "DEPUTADO DISTRITAL": "district_congressman",
}

# Placeholder written where a candidate has no social name.
NO_SOCIAL_NAME = "#NULO#"


def recode(col: Column, mapping: dict[str, str]) -> Column:
    """Map codes to labels with a literal map; unlisted codes and NULL give NULL."""
    lookup = F.create_map(*[F.lit(v) for v in chain.from_iterable(mapping.items())])
    return F.try_element_at(lookup, col)


def sentinel_fallback(preferred: Column, fallback: Column, sentinel: str = NO_SOCIAL_NAME) -> Column:
    """``preferred`` unless it is NULL or the sentinel text, otherwise ``fallback``."""
    return F.coalesce(F.nullif(preferred, F.lit(sentinel)), fallback)

"""Fixed vocabularies of the landing-register exports.

These values are part of the data format: column aliases used by the
register over the years, the Norwegian month names, the document code of a
final sales note, and the cell texts that count as missing.
"""

# Document type code of a final sales note (sluttseddel).
FINAL_NOTE_CODE = "0"

# Transaction column aliases, in priority order, matched against header
# names after trimming and lower-casing.
DATE_ALIASES = ("landingsdato", "landings_dato", "landingsdato (yyyy-mm-dd)")
DOC_TYPE_ALIASES = ("dokumenttype (kode)", "dokumenttype", "dokument_type")
WEIGHT_ALIASES = ("rundvekt", "kvantum_rundvekt", "kvantum (rundvekt)")
VALUE_ALIASES = ("forstehandsverdi", "førstehandsverdi", "forstehands_verdi")

# Role name -> aliases, in the order roles are reported.
TRANSACTION_ROLES = (
    ("date", DATE_ALIASES),
    ("doc_type", DOC_TYPE_ALIASES),
    ("weight", WEIGHT_ALIASES),
    ("value", VALUE_ALIASES),
)
REQUIRED_TRANSACTION_ROLES = ("date", "doc_type", "weight")

# Report files: the date column may also be called "date"; the domestic
# document filter also accepts "dokument type".
REPORT_DATE_ALIASES = ("date",) + DATE_ALIASES
REPORT_DOC_TYPE_ALIASES = DOC_TYPE_ALIASES + ("dokument type",)

# Norwegian month names, January to December.
MONTH_NAMES = (
    "januar", "februar", "mars", "april", "mai", "juni",
    "juli", "august", "september", "oktober", "november", "desember",
)

# Words marking report rows and cells that are captions, not data.
HEADER_ROW_WORD = "måned"
UNIT_CELL_WORD = "rundvekt"

# Cell texts read as missing values in CSV input (besides the empty cell).
MISSING_TOKENS = (
    "NA", "N/A", "n/a", "#N/A", "#N/A N/A", "#NA", "<NA>", "NULL", "null",
    "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN",
    "-1.#QNAN",
)

# Report placeholders read as zero by the lenient number rule.
ZERO_PLACEHOLDERS = ("", "-", ".")

# A cleaned number: optional sign, digits with an optional point, optional
# exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Separators tried for report files, in priority order.
REPORT_SEPARATORS = (";", ",", "\t")

"""Code tables used by the cleaning rules.

These values define the warehouse's published vocabulary; reports and downstream
consumers match on them, so they must not change spelling.
"""

# Marker for an unknown or unusable value, distinct from NULL.
UNKNOWN = "n/a"

# CRM marital status codes (matched after trimming and upper-casing).
MARITAL_STATUS = {"S": "Single", "M": "Married"}

# CRM gender codes; full words are deliberately not recognised in the CRM feed.
CRM_GENDER = {"F": "Female", "M": "Male"}

# ERP gender text, codes and full words (matched after trimming and upper-casing).
ERP_GENDER = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}

# CRM product line codes (matched after trimming and upper-casing).
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other sales", "T": "Touring"}

# ERP country codes rewritten to names; matched after trimming, case-sensitively.
# Any other non-blank value passes through trimmed.
COUNTRY = {"DE": "GERMANY", "US": "United States", "USA": "United States"}

# ERP demographic id prefix: an id starting with this text loses its first three characters.
DEMOGRAPHIC_ID_PREFIX = "NA"
DEMOGRAPHIC_ID_STRIP = 3

# Earliest plausible birth date.
MIN_BIRTH_DATE = "1924-01-01"

# Widest text a warehouse column holds.
MAX_TEXT_LENGTH = 50

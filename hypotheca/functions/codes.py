"""ESMA four-letter codes and their numeric ECB equivalents.

These are the published code lists of the two loan-level templates as the
books translate them. Codes not listed, and no-data codes, translate to NULL.
"""

# Borrower employment status.
EMPLOYMENT = {"EMRS": 1, "EMBL": 2, "EMUK": 3, "UNEM": 4, "SFEM": 5, "NOEM": 6, "STNT": 7, "PNNR": 8, "OTHR": 9}

# Income verification, primary and secondary income.
INCOME_VERIFICATION = {"SCRT": 1, "SCNF": 2, "VRFD": 3, "NVRF": 4, "OTHR": 5, "SCRG": 6}

# Origination channel.
CHANNEL = {"BRAN": 1, "DRCT": 2, "BROK": 3, "WEBI": 4, "TPAC": 5, "TPTC": 6, "OTHR": 7}

# Loan purpose.
PURPOSE = {"PURC": 1, "RMRT": 2, "RENV": 3, "EQRE": 4, "CNST": 5, "DCON": 6, "OTHR": 7, "RMEQ": 8,
           "CMRT": 10, "IMRT": 11, "RGBY": 12, "GSPL": 13}

# Principal payment frequency.
FREQUENCY = {"MNTH": 1, "QUTR": 2, "SEMI": 3, "YEAR": 4, "OTHR": 6}

# Amortisation type: annuity, linear, bullet.
PAYMENT_TYPE = {"FRXX": 1, "FIXE": 2, "BLLT": 6}

# Guarantor type; NHGX (7) is the Dutch national mortgage guarantee.
GUARANTOR = {"NGUA": 1, "FAML": 2, "IOTH": 3, "GOVE": 4, "BANK": 5, "INSU": 6, "NHGX": 7, "FGAS": 8,
             "CATN": 9, "OTHR": 10}

# Interest rate type.
RATE_TYPE = {"FLIF": 1, "FINX": 2, "FXRL": 3, "FXPR": 4, "FLCF": 5, "CAPP": 6, "OTHR": 8, "FLFL": 9,
             "FLCA": 10}

# Rate types whose margin is the full rate, and those that report a margin.
FIXED_RATE_TYPES = ["FXRL", "FXPR", "FLCF"]
MARGIN_RATE_TYPES = ["FLIF", "FINX", "CAPP", "FLFL", "FLCA"]

# Occupancy type.
OCCUPANCY = {"FOWN": 1, "POWN": 2, "TLET": 3, "HOLD": 4, "OTHR": 5, "CAPP": 6}

# Property type.
PROPERTY_TYPE = {"RHOS": 1, "RFLT": 2, "RBGL": 3, "RTHS": 4, "MULF": 5, "PCMM": 7, "BIZZ": 8, "LAND": 10,
                 "OTHR": 11}

# Valuation method, original and current valuation.
VALUATION_METHOD = {"FIEI": 1, "FOEI": 2, "DRVB": 3, "AUVM": 4, "IDXD": 5, "DKTP": 6, "MAEA": 7, "TXAT": 8,
                    "OTHR": 9}

# Account status: performing, arrears, default, redeemed, restructured, other.
ACCOUNT_STATUS = {"PERF": 1, "RNAR": 1, "ARRE": 2, "RARR": 2, "DFLT": 3, "NDFT": 3, "DTCR": 3, "DADB": 3,
                  "RDMD": 4, "REBR": 5, "REDF": 5, "RERE": 5, "RESS": 5, "REOT": 5, "OTHR": 6}

# Account status of the older book A ESMA feed when compared with its ECB tape.
LEGACY_ACCOUNT_STATUS = {"PERF": 1, "ARRE": 2, "DFLT": 3, "RDMD": 4}

# The allowed ESMA account-status domain.
ACCOUNT_STATUS_DOMAIN = list(ACCOUNT_STATUS)

# Bullet repayment is method 1, everything else 2.
BULLET_CODE = "BLLT"

# Constants of the converted tape: currency, rate index, region.
CURRENCY = "EUR"
RATE_INDEX = 12
REGION = "NLZZZ"

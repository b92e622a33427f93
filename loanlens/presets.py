"""Default names and thresholds of the personal-loan propensity workflow.

Every operator takes these as parameters; this module only holds the values the
workflow uses when nothing else is given.
"""

# Key and label columns of the customer extracts.
ID_COL = "DUMMY_ID"
LABEL_COL = "Response"

# Names of the customer tables.
TRAIN_TABLE = "customer_pl_train"
OOT_TABLE = "customer_pl_oot"
BATCH_LINES_TABLE = "batch_file_lines"
SCORES_TABLE = "model_scores"
BRANCH_TABLE = "branch_master"
ARRIVALS_TABLE = "oot_arrivals"

# Basic eligibility rule: inclusive ranges on age and rate, a strict bound on the offer.
AGE_RANGE = (18, 80)
IRR_RANGE = (0, 50)
MIN_OFFER_EXCLUSIVE = 0

# Obligations-to-income share above which a customer is in the high-FOIR cohort.
HIGH_FOIR = 70

# Tenure redundancy: months are dropped when their correlation with days exceeds this.
VINTAGE_COL = "VINTAGE"
VINTAGE_DAYS_COL = "VINTAGE_DAYS"
VINTAGE_CORR_THRESHOLD = 0.9

# Feature pruning thresholds.
MAX_NAME_LEN = 30
ZERO_VAR_MAX_DISTINCT = 1
HIGH_MISSING_PCT = 50.0
CORR_PRUNE_THRESHOLD = 0.95
NUMERIC_TEXT_SHARE = 0.9

# Money columns: name keywords (matched as substrings of the upper-cased name) and
# the distinct-value count a column must exceed.
MONETARY_KEYWORDS = ("AMT", "SALARY", "INVEST", "EMI", "CREDIT")
MONETARY_MIN_DISTINCT_EXCLUSIVE = 5
LOG_PREFIX = "log_"

# Derived columns: salary bands and tenure buckets (inclusive ranges, first match wins).
SALARY_COL = "FINAL_SALARY"
EMI_COL = "TOTAL_EMI_AMT"
SALARY_BANDS = (
    ("LOW", None, 30000, "lt"),
    ("MID", 30000, 60000, "between"),
    ("UPPER", 60001, 120000, "between"),
)
SALARY_BAND_DEFAULT = "HIGH"
VINTAGE_BUCKETS = (
    ("NEW", None, 180, "lt"),
    ("ESTABLISHED", 180, 720, "between"),
)
VINTAGE_BUCKET_DEFAULT = "MATURE"
DERIVED_COLUMNS = ("debt_to_income_ratio", "no_salary_flag", "salary_band_flag", "vintage_bucket")

# Columns left out of the model inputs besides key and label.
NON_FEATURE_COLUMNS = ("salary_band_flag", "vintage_bucket")

# Classification threshold; a score equal to it is class 1.
THRESHOLD = 0.5

# Class names of the confusion counts, for label 0 and label 1.
CLASS_NAMES = ("Non-Response", "Response")

# Candidate models in declaration order; ties in AUC go to the earlier one.
MODEL_ORDER = ("logistic", "decision_tree", "random_forest", "boosted_deep", "boosted_light")

# Stratified split.
VALIDATION_SHARE = 0.2
SEED = 42

# Tokens that mean a missing value in delivered CSV files.
CSV_NULL_TOKENS = ("", "NA", "null", "n/a", "NULL", "NaN")

# Money columns of the training extract whose logarithms are reported.
LOGGED_MONEY = (
    "OFFER_AMT", "FINAL_SALARY", "TOTAL_EMI_AMT", "PREMIUM_SEGMENT_SCORE", "INVESTMENT_BAL",
    "AVG_MONTHLY_CREDIT_TURNOVER_LAST_6_MONTHS",
)

# Drivers of the plain logistic model, in the order in which coefficients are reported.
LOGISTIC_DRIVERS = (
    "AGE", "OFFER_AMT", "FINAL_IRR", "FOIR", "FINAL_SALARY", "TOTAL_EMI_AMT", "VINTAGE_DAYS", "CREDIT_CARD_FLAG",
    "PREMIUM_SEGMENT_SCORE",
)

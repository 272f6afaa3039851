"""Default values for operator and job parameters."""

from datetime import date, datetime

# Playtime below this threshold comes from installing a game, not from playing it.
MIN_MINUTES = 5

# The smallest user id. Subtracting it gives the 32-bit compact id that models use as the user key.
USER_ID_OFFSET = 76561197960265729

# Data splits: random seed, holdout fraction, and number of tuning folds.
SEED = 42
HOLDOUT_FRACTION = 0.25
N_FOLDS = 3

# Hyperparameters of the final model, and the grids for the two hyperparameter searches.
RANK = 30
ITERATIONS = 10
REG_PARAM = 0.1
ALPHA = 1
MLLIB_BLOCKS = 10
RANK_GRID = (8, 10, 12, 16, 30, 40, 50)
REG_PARAM_GRID = (0.01, 0.1, 1.0)
ALPHA_GRID = (1, 10, 40)

# Recommendation page: top-scoring candidates, unowned games shortlisted, games shown, and games per row.
N_CANDIDATES = 100
SHORTLIST_SIZE = 20
SHELF_SIZE = 10
ROW_WIDTH = 5

# Attribution window: a shown game counts as played if a session starts within this many days.
FOLLOW_UP_DAYS = 7

# Popularity chart: size, lookback window in days, as-of time, and backfill date range.
CHART_SIZE = 100
CHART_DAYS = 14
CHART_AS_OF = datetime(2024, 3, 25)
BACKFILL_FIRST_DATE = date(2024, 2, 15)
BACKFILL_LAST_DATE = date(2024, 4, 1)

# Libraries and catalog details fetched before this cutoff are due for a refresh.
STALE_BEFORE = datetime(2024, 3, 1)

# Number of buckets for stored tables that are looked up by user. Every batch writes one file per
# bucket that it touches, so scale this with the size of the tables.
N_USER_BUCKETS = 4

# Store URL prefixes; the game id is appended.
STORE_URL = "https://store.example/app/"
DETAILS_URL = "https://store.example/api/appdetails?appids="

"""Default business settings shared across jobs. Functions that use them accept overrides as arguments."""

# A customer has churned after more than this many days without a purchase.
CHURN_WINDOW_DAYS = 90

# Churn probability thresholds: a customer is predicted to churn at or above the first, flagged
# for a retention call above the second, and reported as high risk above the third.
DECISION_THRESHOLD = 0.5
RETENTION_RISK_THRESHOLD = 0.6
HIGH_RISK_THRESHOLD = 0.7

# Seed for all random operations.
SEED = 42

# Metrics used to score and cluster customers.
RFM_MEASURES = ("recency", "frequency", "monetary")

# Input features of the churn model, in order.
CHURN_FEATURES = (
    "recency",
    "frequency",
    "monetary",
    "n_products",
    "avg_basket",
    "avg_days_between_purchases",
    "r_score",
    "f_score",
    "m_score",
)

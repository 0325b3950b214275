"""Default parameters of the model and its reports."""

# Budget to allocate, in dollars, when the caller does not specify one.
BUDGET = 1_000_000.0
# L2 regularization strength for ridge regression.
RIDGE_ALPHA = 0.1
# Spend, in dollars, at which the marginal ROI of all channels is compared.
BASE_SPEND = 100.0
# A campaign cannot lose more than it cost.
ROI_FLOOR = -1.0
# Target column name and feature column prefix in model frames.
TARGET_NAME = "Revenue"
FEATURE_PREFIX = "Log_"
# Values that are equal to this many decimal places are ranked as ties.
RANK_DECIMALS = 6

"""Business rule constants shared across jobs."""

# Series lengths, counted in rows.
WINDOW = 14
HORIZON = 14
HOLDOUT = 14
WEEK = 7
HISTORY_ROWS = 60
MIN_UPLOAD_ROWS = 30
MIN_TRAINING_ROWS = 20
MIN_FORECAST_ROWS = WINDOW + HOLDOUT

# Training.
TRAIN_PERCENT = 80
BATCH_SIZE = 64
LEARNING_RATE = 0.001
SEED = 42
MIN_EPOCHS = 3
REFRESH_EPOCHS = 12
UPLOAD_EPOCHS = 8

# Defaults for columns missing from a sales file.
DEFAULT_STORE = "STR-UPLOAD-01"
DEFAULT_CATEGORY = "General"
DEFAULT_PRICE = 100.0

# Planning reports.
CURRENCY = "₹"
TOP_SKUS = 3

# Differences below this are floating-point noise.
TOLERANCE = 1e-6

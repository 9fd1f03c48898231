"""Default settings shared by all jobs, and the shape of a training example."""

from dataclasses import dataclass

SEED = 42
MIN_HISTORY_DAYS = 60
HISTORY_WINDOW = 30
FORECAST_HORIZON = 7
BATCH_SIZE = 128
ROWS_PER_SHARD = 4096
DRAWS_PER_EXAMPLE = 5
SYNTHETIC_RATIO = 1.0
NUM_BEST_SELLERS = 50
QUICK_MODE_EXAMPLES = 500

PRODUCT_COL = "product_id"
CATEGORY_COL = "product_category_name"
# Composite key for panel rows and examples. An example's date is its first target day.
PRODUCT_DATE_KEYS = (PRODUCT_COL, "date")
SPLITS = ("train", "val", "test")

# The two training data variants compared in an experiment.
REAL_ONLY = "real_only"
AUGMENTED = "augmented"

# Array columns of an example: the model's input features, followed by the target.
CONDITION_ARRAY_COLS = ("sales_history", "temporal_features", "review_features")
EXAMPLE_ARRAY_COLS = (*CONDITION_ARRAY_COLS, "target_sales")


@dataclass(frozen=True)
class WindowSpec:
    """Settings for splitting a panel chronologically and windowing it into examples."""

    history_window: int = HISTORY_WINDOW
    forecast_horizon: int = FORECAST_HORIZON
    train_ratio: float = 0.7
    val_ratio: float = 0.15

    def __post_init__(self) -> None:
        if min(self.history_window, self.forecast_horizon) < 1:
            raise ValueError("history_window and forecast_horizon must be at least 1")
        if (
            min(self.train_ratio, self.val_ratio) < 0
            or self.train_ratio + self.val_ratio > 1
        ):
            raise ValueError(
                "train_ratio and val_ratio must be non-negative and sum to at most 1"
            )

    @property
    def days(self) -> int:
        """Number of consecutive days that one example covers."""
        return self.history_window + self.forecast_horizon

    @property
    def widths(self) -> dict[str, int]:
        """Length of each array column in an example."""
        return {
            "sales_history": self.history_window,
            "temporal_features": 8,
            "review_features": 2,
            "target_sales": self.forecast_horizon,
        }

    @property
    def condition_width(self) -> int:
        """Length of the three condition arrays when concatenated."""
        return sum(self.widths[name] for name in CONDITION_ARRAY_COLS)


DEFAULT_WINDOW = WindowSpec()

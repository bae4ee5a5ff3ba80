"""Control-chart constants: series length, pattern classes and dataset splits."""

SERIES_LENGTH = 60

# The six control-chart patterns, in label order.
CLASS_NAMES = (
    "Normal",
    "Cyclic",
    "Increasing Trend",
    "Decreasing Trend",
    "Upward Shift",
    "Downward Shift",
)
N_CLASSES = len(CLASS_NAMES)
NORMAL = CLASS_NAMES[0]

# Lines per class when a raw corpus does not specify a block size.
DEFAULT_BLOCK_SIZE = 100

TRAIN, VALIDATE, TEST = SPLITS = ("train", "validate", "test")

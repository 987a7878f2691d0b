"""Constants of the two sentiment scorers."""

NEGATION_SUFFIX = "n't"

# Valence rule constants.
CAPS_BOOST = 0.733
MODIFIER_STEP = 0.293
MODIFIER_DISTANCE_WEIGHTS = (1.0, 0.95, 0.9)
NEGATION_FACTOR = -0.74
BEFORE_BUT = 0.5
AFTER_BUT = 1.5
EXCLAMATION_STEP = 0.292
MAX_EXCLAMATIONS = 4
COMPOUND_ALPHA = 15.0

# Mean rule constants.
MEAN_NEGATION_FACTOR = -0.5

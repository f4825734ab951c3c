"""The fixed record layout shared by every job.

The delivered files and the stored tables describe a wine by 11 laboratory measurements and a
tasters' grade.  The models consume the measurements in exactly this order, so the order is part
of every saved model.
"""

# The 11 measurements, in the order the models use them.
MEASUREMENTS = [
    "fixed_acidity",
    "volatile_acidity",
    "citric_acid",
    "residual_sugar",
    "chlorides",
    "free_sulfur_dioxide",
    "total_sulfur_dioxide",
    "density",
    "ph",
    "sulphates",
    "alcohol",
]

# The training target: the grade given by tasters.
TARGET = "quality"

# The declared 12-column layout of a delivered line: the measurements, then the grade.
LINE_FIELDS = MEASUREMENTS + [TARGET]

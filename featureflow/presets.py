"""Presets of the passenger and question jobs.

These values define the published feature encodings; changing them changes
every model trained with them.
"""

from __future__ import annotations

# Age bands: [0, 13), [13, 18), [18, 23), [23, 29), [29, 34), [34, 43), [43, 150].
AGE_SPLITS = [0.0, 13.0, 18.0, 23.0, 29.0, 34.0, 43.0, 150.0]

# Bands of log10(fare): [0, 0.9), [0.9, 1.2), [1.2, 1.5), [1.5, 10].
FARE_LOG_SPLITS = [0.0, 0.9, 1.2, 1.5, 10.0]

# Honorific title -> title group. Unlisted titles map to OTHER_TITLE_GROUP.
TITLE_GROUPS = {
    "Capt": 1.0, "Col": 1.0, "Major": 1.0, "Dr": 1.0, "Rev": 1.0,
    "Jonkheer": 2.0, "Don": 2.0, "Dona": 2.0, "Sir": 2.0, "Lady": 2.0, "the Countess": 2.0,
    "Mme": 3.0, "Ms": 3.0, "Mrs": 3.0,
    "Mlle": 4.0, "Miss": 4.0,
    "Mr": 5.0,
    "Master": 6.0,
}
OTHER_TITLE_GROUP = 0.0

# Model features, in vector order.
FEATURES = ["sex_index", "title_group", "pclass_index", "embarked_index", "age_bucket", "fare_bucket"]

# Candidate numbers of chi-square-selected features for tuning.
SELECT_K_GRID = [2, 3, 4]
DEFAULT_SELECT_K = 3
CV_FOLDS = 10

# Passenger CSV headers.
TRAIN_HEADER = ["PassengerId", "Survived", "Pclass", "Name", "Sex", "Age", "SibSp", "Parch",
                "Ticket", "Fare", "Cabin", "Embarked"]
SCORE_HEADER = [c for c in TRAIN_HEADER if c != "Survived"]
TRAIN_FILE_SUFFIX = "_train.csv"

# Question dump header.
QUESTION_HEADER = ["id", "title", "content", "tags"]

# Click log: label, 13 integer and 26 categorical features.
CLICK_INT_COLS = [f"i{k}" for k in range(1, 14)]
CLICK_CAT_COLS = [f"c{k}" for k in range(1, 27)]
CLICK_COLS = ["label"] + CLICK_INT_COLS + CLICK_CAT_COLS

# Number of hashed term-frequency buckets.
HASHED_TERMS = 1 << 18

SEED = 42

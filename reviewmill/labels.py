"""Complaint labels and weak-labeling statuses."""

NO_COMPLAINT = "NO_COMPLAINT"

# The classes that the model predicts, in the order used by every report.
MODEL_LABELS = (
    NO_COMPLAINT,
    "FUNCTIONALITY",
    "BUILD_QUALITY",
    "SHIPPING",
    "FIT_COMPATIBILITY",
    "USABILITY_SETUP",
)

# Annotators can also use OTHER for complaints that fit none of the model's classes.
HUMAN_LABELS = (*MODEL_LABELS, "OTHER")

LABELED = "LABELED"
ABSTAIN = "ABSTAIN"
CONFLICT = "CONFLICT"

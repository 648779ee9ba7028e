"""Reference implementation of the classifier for small inputs, using dense matrices and Newton's method."""

import re

import numpy as np


def tokenize(text):
    return re.findall(r"\w\w+", (text or "").lower())

"""N-gram language models and next-word prediction on Spark."""

from gramloom.functions.text import ANY_CHARACTER, HEBREW, LETTERS
from gramloom.operators.model import build_model
from gramloom.operators.words import WordRule
from gramloom.session import get_session

__all__ = [
    "ANY_CHARACTER",
    "HEBREW",
    "LETTERS",
    "WordRule",
    "build_model",
    "get_session",
]

"""Column expressions used across the operators."""

from .expressions import *

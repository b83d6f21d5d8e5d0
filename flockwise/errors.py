"""Exceptions raised for invalid clustering requests."""


class InvalidRequest(ValueError):
    """Base class for invalid fit requests. ``status`` is the error code used in reports."""

    status = "bad_request"


class InvalidMethod(InvalidRequest):
    """The clustering method is unknown."""

    status = "bad_method"


class InvalidFeatures(InvalidRequest):
    """The feature list is too short, contains duplicates or references invalid columns."""

    status = "bad_features"


class InvalidSeeding(InvalidRequest):
    """The seeding strategy is unknown, or the supplied initial centres are incompatible with the fit."""

    status = "bad_centroid_method"


class InvalidClusterCount(InvalidRequest):
    """The number of clusters is missing, too small or too large for the data."""

    status = "bad_k"

"""Exceptions raised for invalid job inputs."""


class InputError(Exception):
    """A job's inputs are invalid. The message describes what to fix."""


class MissingInputError(InputError):
    """A source, column, stored model or published report is missing."""


class RepeatedKeyError(InputError):
    """A join key that must be unique has duplicate values."""

"""Errors raised by the guards of imports, deletes and graph walks."""


class HierarchyError(ValueError):
    """A request that the hierarchy operators refuse: an unknown node or root,
    a cycle, a path that is too deep, or a reached edge without a label.

    Raised before anything is written, so a failed job leaves no output.
    """

"""Local names inside an expression."""


def let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and make it available to ``body`` as ``name``."""
    return f"transform(array({value}), {name} -> {body})[0]"

"""Bridge tables that link facts to multivalued attributes.

Facts are keyed by their source row ids, so a bridge can reference them without a key lookup.
"""

"""Operators that prepare training data for language models. The rest of the library does not depend on them."""

"""Account balances computed from a journal of atomic bank transactions."""

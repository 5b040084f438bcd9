"""Read-only diagnostics for raw extracts: profiles, integrity checks and rule suggestions."""

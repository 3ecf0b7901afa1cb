"""Reading source exports, conforming their layouts and keeping published table versions."""

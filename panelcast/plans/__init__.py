"""End-to-end jobs of the yield study, one function per published table."""

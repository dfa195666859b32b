"""Reading ticket exports and rule tables; writing ticket tables."""

"""Jobs on individual census blocks and their neighbours."""

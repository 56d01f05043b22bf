"""Reports over daily facts and raw orders."""

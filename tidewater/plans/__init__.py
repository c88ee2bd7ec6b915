"""Jobs over a landing-zone folder; every public function takes (spark, folder)."""

"""Writers for genomics file formats, and safe replacement of existing output."""

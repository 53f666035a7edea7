import sys

from hostlake.cli import main

sys.exit(main())

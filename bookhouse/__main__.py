import sys

from bookhouse.cli import main

sys.exit(main())

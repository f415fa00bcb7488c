import sys

from tillcast.cli import main

sys.exit(main())
